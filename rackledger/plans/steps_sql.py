"""DuckDB SQL equivalents of the transformations in `steps`."""

from rackledger.estate.entities_sql import (
    ADAPTER_SLOTS,
    ASSETS,
    BOOKINGS,
    HOST_ROWS,
    VOLUMES,
)
from rackledger.plans import reports_sql
from rackledger.plans.reports_sql import CLUSTER_VM_COUNTS, RESOURCE_MATCHES, STAGED_VMS

SCAN_SOURCE = "SELECT * FROM host_info"
PUBLISH_VIEW = reports_sql.CLUSTER_SUMMARY
REPLACE_SNAPSHOT = reports_sql.SERVICE_DEDUP

EXTRACT_VENDOR = (
    f"WITH {HOST_ROWS} SELECT record_id, manufacturer, first_word FROM host_rows"
)
EXTRACT_MODEL_SUFFIX = (
    f"WITH {HOST_ROWS} SELECT record_id, host_model, last_two_segments FROM host_rows"
)
HARDWARE_SIGNATURE = f"""
WITH {HOST_ROWS}
SELECT record_id, host_name,
       concat(first_word, '-', last_two_segments, '-', cpu_num, '-', cpu_core) AS hardware_signature
FROM host_rows
"""
HOST_TOTALS = reports_sql.HOST_TOTALS
PARTITION_TOTALS = """
SELECT *, (sum(num_cpu) OVER cluster)::BIGINT AS nb_cpu, (sum(host_memory_mb) OVER cluster)::BIGINT AS memory_mb
FROM (SELECT record_id, lower(rtrim(host_cluster, ' ')) AS cluster_key,
             if(trim(num_cpu, ' ') = '', 0, TRY_CAST(regexp_extract(num_cpu, '^ *[+-]?[0-9]+ *$') AS INT)) AS num_cpu,
             host_memory_mb
      FROM host_info)
WINDOW cluster AS (PARTITION BY cluster_key)
"""
FLAG_OS_FAMILY = """
SELECT record_id, vm_name, os, os ILIKE '%windows%' AS os_windows, os ILIKE '%red hat%' AS os_linux,
       NOT (os_windows OR os_linux) AS os_others
FROM vm_info
"""
VM_COUNTS = f"SELECT cluster_key, nb_vm, os_total FROM ({CLUSTER_VM_COUNTS})"
VM_OS_COUNTS = (
    f"SELECT cluster_key, os_windows, os_linux, os_others FROM ({CLUSTER_VM_COUNTS})"
)
ATTACH_AGGREGATES = f"""
WITH {HOST_ROWS}
SELECT * EXCLUDE (cluster_key)
FROM (SELECT cluster_name, lower(rtrim(cluster_name, ' ')) AS cluster_key FROM cluster_info)
LEFT JOIN (SELECT cluster_key, sum(cpus)::BIGINT AS nb_cpu, count(DISTINCT host_key) AS nb_hosts
           FROM host_rows GROUP BY ALL) USING (cluster_key)
LEFT JOIN ({CLUSTER_VM_COUNTS}) USING (cluster_key)
"""
ZERO_FILL = f"SELECT cluster_name, coalesce(COLUMNS(* EXCLUDE (cluster_name)), 0) FROM ({ATTACH_AGGREGATES})"

FILTER_ANY_PRESENT = (
    f"WITH {ADAPTER_SLOTS} SELECT * EXCLUDE (host_key, slot) FROM slots"
)
DISTINCT_ROWS = f"""
SELECT min(COLUMNS(* EXCLUDE (content))), count(*) AS copies
FROM (SELECT *, [lower(rtrim(value, ' ')) FOR value IN [*COLUMNS(*)]] AS content FROM ({FILTER_ANY_PRESENT}))
GROUP BY content
"""
NUMBER_SLOTS = f"WITH {ADAPTER_SLOTS} SELECT * FROM slots"
DISCOVER_SLOTS = (
    f"WITH {ADAPTER_SLOTS} SELECT coalesce(max(slot), 0) AS slots FROM slots"
)
UNPIVOT_SLOTS = f"""
WITH {ADAPTER_SLOTS}
SELECT host_key, host_name, slot, unnest(['vhba_device_', 'vhba_worldwide_name_', 'vhba_status_']) || slot AS cell_name,
       unnest([device, worldwide_name, adapter_status]) AS cell_value
FROM slots
"""

KEEP_FIRST = """
SELECT * FROM server_lifecycle QUALIFY record_id = max(record_id) OVER (PARTITION BY lower(rtrim(vm_name, ' ')))
"""

EFFECTIVE_COMPANY = f"""
WITH {ASSETS} SELECT sys_id, item_name, overridden, sought AS effective_company FROM items WHERE class = 'server'
"""
HARDWARE_COMPANY = f"""
WITH {ASSETS}
SELECT sys_id, item_name, company_id, company_name, company_cluster, company_code FROM assets WHERE class = 'hardware'
"""
SERVER_COMPANY = f"""
WITH {ASSETS}
SELECT sys_id, item_name, company_id, company_name, company_cluster, company_code FROM assets WHERE class = 'server'
"""
MATCH_RESOURCES = f"""
SELECT reading_id, resource_name, hardware_client, hardware_cluster, server_client, server_cluster
FROM ({RESOURCE_MATCHES})
"""
PREFER_SOURCE = f"""
SELECT reading_id, hardware_client, server_client, coalesce(server_client, hardware_client) AS client
FROM ({RESOURCE_MATCHES})
"""
APPEND_COLUMNS = """
SELECT *, measured_at::DATE AS reading_date,
       CASE WHEN interval_s > 0 THEN energy_wh::DOUBLE * 3600 / interval_s END AS mean_watts
FROM sustainability
"""

KEEP_PREFERRED_VM = """
SELECT DISTINCT ON (lower(rtrim(vm_name, ' '))) * FROM vm_info
ORDER BY lower(rtrim(power_state, ' ')) DESC NULLS LAST, record_id DESC
"""
STAGE_VM_BASE = STAGED_VMS
SHORTEN_HOST_NAMES = (
    f"SELECT record_id, vm_host AS host_name, visdk_server FROM ({STAGED_VMS})"
)
CONVERT_MB_TO_GB = f"SELECT record_id, vm_unshared_gb, vm_memory_gb, vm_provisioned_gb FROM ({STAGED_VMS})"
EXTRACT_DATASTORE = f"SELECT record_id, vm_path, datastore_name FROM ({STAGED_VMS})"
EXTRACT_STORAGE_BAY = "SELECT record_id, address, address[21:24] AS bay FROM datastores"
DATASTORE_ENRICH = f"""
WITH {VOLUMES}
SELECT v.*, address AS datastore_address, capacity_mb // 1024 AS datastore_capacity_gb,
       free_space_mb // 1024 AS datastore_free_space_gb, free_pct AS datastore_free_pct, address[21:24] AS bay
FROM ({EXTRACT_DATASTORE}) v LEFT JOIN volumes d ON d.datastore_name = lower(rtrim(v.datastore_name, ' '))
"""
LOOKUP_ENRICH = """
SELECT v.record_id, v.cluster_name,
       billing_function AS cluster_billing_function, high_availability AS cluster_high_availability
FROM vm_info v
LEFT JOIN (SELECT DISTINCT ON (name) lower(rtrim(cluster_name, ' ')) AS name, *
           FROM cluster_info ORDER BY record_id DESC)
       ON name = lower(rtrim(v.cluster_name, ' '))
"""
TRIM_NAMES = "SELECT record_id, trim(vm_name, ' ') AS vm_name FROM vm_info"
STAMP_IMPORT = "SELECT TIMESTAMP '2024-02-01' AS import_date, record_id, vm_name, exported_at FROM vm_info"

EXCLUDE_RETIRED = (
    f"WITH {BOOKINGS} SELECT * EXCLUDE (lios, site_type, cpus, memory_gb) FROM bookings"
)
EXTRACT_PROJECT_ID = (
    f"WITH {BOOKINGS} SELECT vm_name, project_ref, lios FROM all_bookings"
)
CLASSIFY_SITE = (
    f"WITH {BOOKINGS} SELECT vm_name, high_availability, site_type FROM all_bookings"
)
COERCE_MEASURES = f"WITH {BOOKINGS} SELECT vm_name, cpus AS vm_cpus, memory_gb AS vm_memory_gb FROM all_bookings"
CAPACITY_SCORE = f"""
WITH {BOOKINGS}
SELECT site_type, sum(cpus)::BIGINT AS total_cpu, sum(memory_gb) AS total_memory_gb,
       (total_cpu + total_memory_gb / 4) * if(site_type = 'Bisite', 2, 1) AS capacity_score
FROM bookings GROUP BY site_type
"""
