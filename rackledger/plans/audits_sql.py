"""DuckDB SQL equivalents of the queries in `audits`."""

from rackledger.estate.entities_sql import (
    ASSETS,
    DETAILS,
    HOSTS,
    SERVICE_ROWS,
    VM_ROWS,
    VMS,
)

SERVICE_DUPLICATE_REPORT = f"""
WITH {SERVICE_ROWS},
paired AS (
    SELECT r, first_value(r) OVER (PARTITION BY server_name, app_name, service_name
                                   ORDER BY service_sys_id NULLS FIRST, record_id DESC) AS k
    FROM (SELECT DISTINCT * FROM records) r
)
SELECT r.record_id, k.record_id AS kept_record_id, concat_ws(',',
       if(r.service_id IS DISTINCT FROM k.service_id, 'service_id', NULL),
       if(r.child_service_ref IS DISTINCT FROM k.child_service_ref, 'child_service_ref', NULL),
       if(r.parent_service_ref IS DISTINCT FROM k.parent_service_ref, 'parent_service_ref', NULL),
       if(r.app_id IS DISTINCT FROM k.app_id, 'app_id', NULL),
       if(r.app_class_name IS DISTINCT FROM k.app_class_name, 'app_class_name', NULL),
       if(r.app_subtype IS DISTINCT FROM k.app_subtype, 'app_subtype', NULL),
       if(r.service_criticality IS DISTINCT FROM k.service_criticality, 'service_criticality', NULL),
       if(r.parent_offering_id IS DISTINCT FROM k.parent_offering_id, 'parent_offering_id', NULL)) AS differing
FROM paired WHERE r.record_id <> k.record_id
"""

LOOKUP_AMBIGUITY_AUDIT = """
WITH kinds AS (SELECT lower(rtrim(COLUMNS(*)::VARCHAR, ' ')) FROM vm_details),
volumes AS (SELECT lower(rtrim(COLUMNS(*)::VARCHAR, ' ')) FROM datastores),
clusters AS (SELECT lower(rtrim(COLUMNS(*)::VARCHAR, ' ')) FROM cluster_info),
entries AS (SELECT lower(rtrim(COLUMNS(*)::VARCHAR, ' ')) FROM server_lifecycle),
counted (lookup_name, lookup_key, records, variants) AS (
    SELECT detail_kind, vm_name, count(DISTINCT record_id),
           count(DISTINCT (cores_per_socket, sockets, disk_capacity_mb, ipv4_address, tools_version))
    FROM kinds WHERE detail_kind IN ('cpu', 'disk', 'network', 'tools') GROUP BY ALL
    UNION ALL
    SELECT 'datastore', datastore_name, count(DISTINCT record_id),
           count(DISTINCT (address, capacity_mb, free_space_mb, free_pct))
    FROM volumes GROUP BY ALL
    UNION ALL
    SELECT 'cluster', cluster_name, count(DISTINCT record_id),
           count(DISTINCT (billing_function, high_availability, install_status))
    FROM clusters GROUP BY ALL
    UNION ALL
    SELECT 'lifecycle', vm_name, count(DISTINCT record_id),
           count(DISTINCT (checked_out_date, hardware_status, created_date, support_group))
    FROM entries GROUP BY ALL
)
SELECT * FROM counted WHERE lookup_key IS NOT NULL AND variants >= 2
"""

MAPPING_FANOUT_AUDIT = f"""
WITH {ASSETS},
matches AS (
    SELECT resource_name, count(*) FILTER (class = 'hardware') AS hardware_matches,
           count(*) FILTER (class = 'server') AS server_matches,
           greatest(hardware_matches, 1) * greatest(server_matches, 1) AS factor
    FROM assets GROUP BY resource_name
)
SELECT m.*, count(*) AS reading_rows, sum(coalesce(energy_wh, 0) * (factor - 1))::BIGINT AS excess_energy_wh
FROM matches m JOIN sustainability s ON m.resource_name = lower(rtrim(s.resource_name, ' '))
WHERE factor > 1 GROUP BY ALL
"""

ORPHAN_REFERENCE_AUDIT = """
WITH uses (referrer, target, name) AS (
    SELECT 'vm_info.cluster_name', 'cluster', cluster_name FROM vm_info
    UNION ALL SELECT 'host_info.host_cluster', 'cluster', host_cluster FROM host_info
    UNION ALL SELECT 'host_adapters.host_name', 'host', host_name FROM host_adapters
    UNION ALL SELECT 'vm_details.vm_name', 'vm', vm_name FROM vm_details
    UNION ALL SELECT 'service_records.server_name', 'vm', server_name FROM service_records
    UNION ALL SELECT 'config_items.company', 'company', company FROM config_items
    UNION ALL SELECT 'service_records.parent_offering_id', 'offering', parent_offering_id FROM service_records
    UNION ALL SELECT 'sustainability.resource_name', 'resource', resource_name FROM sustainability
),
known (target, name) AS (
    SELECT 'cluster', cluster_name FROM cluster_info
    UNION ALL SELECT 'host', host_name FROM host_info
    UNION ALL SELECT 'vm', vm_name FROM vm_info
    UNION ALL SELECT 'company', sys_id FROM companies
    UNION ALL SELECT 'offering', sys_id FROM config_items WHERE lower(rtrim(item_class, ' ')) = 'offering'
    UNION ALL SELECT 'resource', item_name FROM config_items
              WHERE lower(rtrim(item_class, ' ')) IN ('hardware', 'server')
)
SELECT referrer, lower(rtrim(u.name, ' ')) AS missing_value, count(*) AS row_count
FROM uses u ANTI JOIN known k ON u.target = k.target AND lower(rtrim(u.name, ' ')) = lower(rtrim(k.name, ' '))
WHERE u.name IS NOT NULL GROUP BY ALL
"""

INVENTORY_RECONCILIATION = """
WITH exported AS (SELECT DISTINCT lower(trim(vm_name, ' ')) AS machine_name, true AS in_inventory FROM vm_info),
registered AS (
    SELECT DISTINCT ON (machine_name) lower(trim(vm_name, ' ')) AS machine_name, true AS in_lifecycle,
           lower(rtrim(hardware_status, ' ')) AS hardware_status
    FROM server_lifecycle ORDER BY record_id DESC
),
booked AS (SELECT DISTINCT lower(trim(vm_name, ' ')) AS machine_name, true AS in_projects FROM project_vms),
listed AS (
    SELECT DISTINCT lower(trim(item_name, ' ')) AS machine_name, true AS in_servers
    FROM config_items WHERE lower(rtrim(item_class, ' ')) = 'server'
)
SELECT machine_name, coalesce(COLUMNS('^in_'), false), hardware_status,
       CASE WHEN in_inventory AND in_lifecycle IS NULL THEN 'unregistered'
            WHEN in_inventory AND hardware_status = 'retired' THEN 'retired_but_present'
            WHEN in_inventory IS NULL AND hardware_status = 'installed' THEN 'installed_but_absent' END AS finding
FROM exported FULL JOIN registered USING (machine_name) FULL JOIN booked USING (machine_name)
FULL JOIN listed USING (machine_name)
WHERE machine_name <> ''
"""

VM_NAME_COLLISIONS = f"""
WITH {VM_ROWS},
latest AS (SELECT DISTINCT ON (object_id) * FROM vm_rows ORDER BY exported_at DESC, record_id DESC),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY vm_name ORDER BY power_state DESC NULLS LAST, record_id DESC) AS place
    FROM latest WHERE object_id IS NOT NULL AND vm_name IS NOT NULL
)
SELECT vm_name, count(*) AS machines, count(DISTINCT cluster_name) AS clusters,
       min(object_id) FILTER (place = 1) AS shown_object_id,
       sum(coalesce(cpus, 0)) FILTER (place > 1)::BIGINT AS hidden_cpus,
       sum(coalesce(vm_provisioned_mb, 0)) FILTER (place > 1)::BIGINT AS hidden_provisioned_mb
FROM ranked GROUP BY vm_name HAVING machines >= 2
"""

VM_SPEC_CONSISTENCY = f"""
WITH {VMS}, {DETAILS},
checks (vm_name, check_name, declared, observed) AS (
    SELECT vm_name, 'cpus', cpus::BIGINT,
           (SELECT cores_per_socket::BIGINT * sockets FROM details d
            WHERE d.vm_name = v.vm_name AND detail_kind = 'cpu' ORDER BY d.record_id DESC LIMIT 1)
    FROM vms v
    UNION ALL
    SELECT vm_name, 'num_virtual_disks', num_virtual_disks,
           (SELECT count(*) FROM details d WHERE d.vm_name = v.vm_name AND detail_kind = 'disk')
    FROM vms v
    UNION ALL
    SELECT vm_name, 'nics', nics,
           (SELECT count(*) FROM details d WHERE d.vm_name = v.vm_name AND detail_kind = 'network')
    FROM vms v
)
SELECT * FROM checks WHERE vm_name IS NOT NULL AND declared IS DISTINCT FROM observed
"""

IP_ADDRESS_CONFLICTS = f"""
WITH {DETAILS},
claims AS (
    SELECT vm_name, trim(unnest(string_split(ipv4_address, ',')), ' ') AS ip_address
    FROM details WHERE detail_kind = 'network'
)
SELECT ip_address, count(DISTINCT vm_name) AS vm_count, min(vm_name) AS first_vm, max(vm_name) AS last_vm
FROM claims
WHERE ip_address <> '0.0.0.0' AND len(string_split(ip_address, '.')) = 4
  AND list_has_all(range(256)::VARCHAR[], string_split(ip_address, '.'))
GROUP BY ip_address HAVING vm_count >= 2
"""

VM_PLACEMENT_AUDIT = f"""
WITH {VMS}, {HOSTS},
clusters AS (
    SELECT DISTINCT ON (name) lower(rtrim(cluster_name, ' ')) AS name, lower(rtrim(install_status, ' ')) AS status
    FROM cluster_info ORDER BY record_id DESC
)
SELECT vm_name, cluster_name, v.host AS host_name, host_cluster,
       CASE WHEN h.host IS NULL THEN 'unknown_host'
            WHEN host_cluster IS DISTINCT FROM cluster_name THEN 'host_in_other_cluster'
            WHEN status = 'retired' THEN 'retired_cluster' END AS finding
FROM vms v LEFT JOIN hosts h ON h.host = v.host LEFT JOIN clusters ON name = cluster_name
WHERE power_state = 'poweredon' AND finding IS NOT NULL
"""
