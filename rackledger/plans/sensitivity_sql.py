"""DuckDB SQL equivalents of the `sensitivity` plans."""

from rackledger.estate.entities_sql import BOOKINGS, DETAILS, VM_ROWS, VOLUMES

SIZE_TRUNCATION_AUDIT = f"""
WITH {VM_ROWS}, {DETAILS}, {VOLUMES},
kept AS (
    SELECT record_id, lower(rtrim(vm_name, ' ')) AS vm_key, vm_unshared_mb FROM vm_info
    QUALIFY row_number() OVER (PARTITION BY vm_key
                               ORDER BY lower(rtrim(power_state, ' ')) DESC NULLS LAST, record_id DESC) = 1
),
disks AS (
    SELECT vm_name AS vm_key, max(disk_capacity_mb) AS disk_mb FROM details WHERE detail_kind = 'disk' GROUP BY vm_name
),
sizes AS (
    SELECT cluster_name,
           unnest(['vm_unshared_gb', 'vm_memory_gb', 'vm_provisioned_gb', 'disk_capacity_gb', 'datastore_capacity_gb',
                   'datastore_free_space_gb']) AS size_column,
           unnest([vm_unshared_mb, vm_memory_mb, vm_provisioned_mb, disk_mb, capacity_mb, free_space_mb]) AS mb
    FROM kept JOIN (SELECT DISTINCT * FROM vm_rows) USING (record_id)
    LEFT JOIN disks USING (vm_key) LEFT JOIN volumes USING (datastore_name)
)
SELECT cluster_name, size_column, count(mb) AS sized_vms, count(*) FILTER (mb % 1024 <> 0) AS truncated_vms,
       count(*) FILTER (mb <> 0 AND mb // 1024 = 0) AS zeroed_vms, coalesce(sum(mb // 1024), 0)::BIGINT AS whole_gb,
       coalesce(sum(mb / 1024), 0) AS fractional_gb
FROM sizes GROUP BY ALL
"""

CASE_SENSITIVITY_AUDIT = f"""
WITH {BOOKINGS},
exports AS (SELECT lower(rtrim(cluster_name, ' ')) AS subject, rtrim(vm_name, ' ') AS name, os FROM vm_info),
booked AS (
    SELECT lower(lios) AS subject, rtrim(install_status, ' ') AS status, coalesce(cpus, 0) AS cpus FROM all_bookings
),
figures (figure, subject, folded_value, cased_value) AS (
    SELECT 'nb_vm', subject, count(DISTINCT lower(name)), count(DISTINCT name) FROM exports GROUP BY subject
    UNION ALL SELECT 'os_windows', subject, count(DISTINCT lower(name)) FILTER (lower(os) LIKE '%windows%'),
                     count(DISTINCT name) FILTER (os LIKE '%Windows%') FROM exports GROUP BY subject
    UNION ALL SELECT 'os_linux', subject, count(DISTINCT lower(name)) FILTER (lower(os) LIKE '%red hat%'),
                     count(DISTINCT name) FILTER (os LIKE '%Red Hat%') FROM exports GROUP BY subject
    UNION ALL SELECT 'os_others', subject,
                     count(DISTINCT lower(name)) FILTER (NOT regexp_matches(lower(os), 'windows|red hat')),
                     count(DISTINCT name) FILTER (NOT regexp_matches(os, 'Windows|Red Hat'))
              FROM exports GROUP BY subject
    UNION ALL SELECT 'bookings', subject, count(*) FILTER (lower(status) <> 'retired'),
                     count(*) FILTER (status <> 'Retired') FROM booked GROUP BY subject
    UNION ALL SELECT 'total_cpu', subject, sum(if(lower(status) <> 'retired', cpus, 0))::BIGINT,
                     sum(if(status <> 'Retired', cpus, 0))::BIGINT FROM booked GROUP BY subject
)
FROM figures WHERE folded_value <> cased_value
"""
