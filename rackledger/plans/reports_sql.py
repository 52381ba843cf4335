"""DuckDB SQL equivalents of the `reports` and `refresh` plans."""

from rackledger.estate.entities_sql import (
    ADAPTER_SLOTS,
    ASSETS,
    BOOKINGS,
    DETAILS,
    HOST_ROWS,
    VOLUMES,
)

STAGED_VMS = """
SELECT * REPLACE (upper(string_split(vm_host, '.')[1]) AS vm_host,
                  upper(string_split(visdk_server, '.')[1]) AS visdk_server,
                  vm_unshared_gb // 1024 AS vm_unshared_gb, vm_memory_gb // 1024 AS vm_memory_gb,
                  vm_provisioned_gb // 1024 AS vm_provisioned_gb),
       CASE WHEN instr(vm_path, ']') > instr(vm_path, '[')
            THEN vm_path[instr(vm_path, '[') + 1 : instr(vm_path, ']') - 1] END AS datastore_name
FROM (SELECT * RENAME (host_name AS vm_host, vm_unshared_mb AS vm_unshared_gb, vm_memory_mb AS vm_memory_gb,
                       vm_provisioned_mb AS vm_provisioned_gb) FROM vm_info)
"""

CLOSING_VM_INVENTORY = f"""
WITH {DETAILS}, {VOLUMES},
kept AS (
    SELECT *, lower(rtrim(vm_name, ' ')) AS name FROM ({STAGED_VMS})
    QUALIFY row_number() OVER (PARTITION BY name
                               ORDER BY lower(rtrim(power_state, ' ')) DESC NULLS LAST, record_id DESC) = 1
),
picked AS (
    FROM details
    QUALIFY row_number() OVER (PARTITION BY vm_name, detail_kind
                               ORDER BY if(detail_kind = 'disk', disk_capacity_mb, record_id) DESC NULLS LAST) = 1
),
clusters AS (
    FROM cluster_info QUALIFY record_id = max(record_id) OVER (PARTITION BY lower(rtrim(cluster_name, ' ')))
),
entries AS (
    FROM server_lifecycle QUALIFY record_id = max(record_id) OVER (PARTITION BY lower(rtrim(vm_name, ' ')))
)
SELECT TIMESTAMP '2024-02-01' AS import_date,
       v.* EXCLUDE (record_id, exported_at, datastore_name, name) REPLACE (trim(v.vm_name, ' ') AS vm_name),
       disk.disk_capacity_mb // 1024 AS disk_capacity_gb,
       cpu.cores_per_socket AS cpu_cores_per_socket, cpu.sockets AS cpu_sockets,
       d.address AS datastore_address, d.capacity_mb // 1024 AS datastore_capacity_gb,
       d.free_space_mb // 1024 AS datastore_free_space_gb, d.free_pct AS datastore_free_pct, d.address[21:24] AS bay,
       net.ipv4_address AS network_ip, tools.tools_version,
       c.billing_function AS cluster_billing_function, c.high_availability AS cluster_high_availability,
       e.checked_out_date AS server_checked_out_date, e.hardware_status AS server_hardware_status,
       e.created_date AS server_created_date, e.support_group AS server_support_group
FROM kept v
LEFT JOIN (FROM picked WHERE detail_kind = 'disk') disk ON disk.vm_name = name
LEFT JOIN (FROM picked WHERE detail_kind = 'cpu') cpu ON cpu.vm_name = name
LEFT JOIN (FROM picked WHERE detail_kind = 'network') net ON net.vm_name = name
LEFT JOIN (FROM picked WHERE detail_kind = 'tools') tools ON tools.vm_name = name
LEFT JOIN volumes d ON d.datastore_name = lower(rtrim(v.datastore_name, ' '))
LEFT JOIN clusters c ON lower(rtrim(c.cluster_name, ' ')) = lower(rtrim(v.cluster_name, ' '))
LEFT JOIN entries e ON lower(rtrim(e.vm_name, ' ')) = name
"""

HOST_TOTALS = f"""
WITH {HOST_ROWS}
SELECT *, concat(first_word, '-', last_two_segments, '-', cpu_num, '-', cpu_core) AS hardware_signature
FROM (
    SELECT cluster_key, sum(cpus)::BIGINT AS nb_cpu, count(DISTINCT host_key) AS nb_hosts,
           min(h.first_word) AS first_word, min(h.last_two_segments) AS last_two_segments, cpu_num, cpu_core
    FROM host_rows h
    GROUP BY cluster_key, lower(h.first_word), lower(rtrim(h.last_two_segments, ' ')), cpu_num, cpu_core
)
"""

CLUSTER_VM_COUNTS = """
SELECT lower(rtrim(cluster_name, ' ')) AS cluster_key, count(DISTINCT name) AS nb_vm, count(os) AS os_total,
       count(DISTINCT name) FILTER (os ILIKE '%windows%') AS os_windows,
       count(DISTINCT name) FILTER (os ILIKE '%red hat%') AS os_linux,
       count(DISTINCT name) FILTER (NOT regexp_matches(lower(os), 'windows|red hat')) AS os_others
FROM (SELECT *, lower(rtrim(vm_name, ' ')) AS name FROM vm_info) GROUP BY ALL
"""

CLUSTER_SUMMARY = f"""
SELECT cluster_name, coalesce(COLUMNS('^(nb|os)_'), 0),
       first_word, last_two_segments, cpu_num, cpu_core, hardware_signature
FROM (SELECT cluster_name, lower(rtrim(cluster_name, ' ')) AS cluster_key FROM cluster_info)
LEFT JOIN ({HOST_TOTALS}) USING (cluster_key)
LEFT JOIN ({CLUSTER_VM_COUNTS}) USING (cluster_key)
"""

PACKED_HBA_PIVOT = f"""
WITH {ADAPTER_SLOTS}, width AS (SELECT max(slot) FROM slots)
SELECT min(host_name) AS host_name, (FROM width) AS slots,
       list_resize(flatten(list([device, worldwide_name, adapter_status] ORDER BY slot)), 3 * (FROM width)) AS cells
FROM slots GROUP BY host_key
"""

SERVICE_DEDUP = """
SELECT DISTINCT ON (lower(rtrim(server_name, ' ')), lower(rtrim(app_name, ' ')), lower(rtrim(service_name, ' ')))
       * EXCLUDE (record_id)
FROM service_records ORDER BY lower(rtrim(service_sys_id, ' ')) NULLS FIRST, record_id DESC
"""

RESOURCE_MATCHES = f"""
WITH {ASSETS}
SELECT r.*, h.company_name AS hardware_client, h.company_cluster AS hardware_cluster,
       s.company_name AS server_client, s.company_cluster AS server_cluster
FROM sustainability r
LEFT JOIN (FROM assets WHERE class = 'hardware') h ON h.resource_name = lower(rtrim(r.resource_name, ' '))
LEFT JOIN (FROM assets WHERE class = 'server') s ON s.resource_name = lower(rtrim(r.resource_name, ' '))
"""

SUSTAINABILITY_MAPPING = f"""
SELECT * EXCLUDE (hardware_client, hardware_cluster, server_client, server_cluster),
       coalesce(server_client, hardware_client) AS client, coalesce(server_cluster, hardware_cluster) AS client_cluster
FROM ({RESOURCE_MATCHES})
"""

PROJECT_RESOURCE_SUMMARY = f"""
WITH {BOOKINGS}
SELECT min(b.lios) AS lios, site_type, sum(cpus)::BIGINT AS total_cpu, sum(memory_gb) AS total_memory_gb,
       (total_cpu + total_memory_gb / 4) * if(site_type = 'Bisite', 2, 1) AS capacity_score
FROM bookings b GROUP BY lower(b.lios), site_type
"""

REPORT_SIZES = f"""
SELECT 'vm_enrichment' AS report, count(*) AS row_count, 53 AS column_count FROM ({CLOSING_VM_INVENTORY})
UNION ALL SELECT 'cluster_summary', count(*), 13 FROM ({CLUSTER_SUMMARY})
UNION ALL SELECT 'hba_pivot', count(*), 1 + 3 * coalesce(max(slots), 0) FROM ({PACKED_HBA_PIVOT})
UNION ALL SELECT 'service_dedup', count(*), 12 FROM ({SERVICE_DEDUP})
UNION ALL SELECT 'sustainability_mapping', count(*), 10 FROM ({SUSTAINABILITY_MAPPING})
UNION ALL SELECT 'project_resource_summary', count(*), 5 FROM ({PROJECT_RESOURCE_SUMMARY})
"""
