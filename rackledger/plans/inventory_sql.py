"""DuckDB SQL equivalents of the `inventory` plans."""

from rackledger.estate.entities_sql import DETAILS, REGISTER, VMS

VM_GROUPS = f"""
WITH {VMS}, {REGISTER}
SELECT CASE WHEN os IS NULL THEN NULL WHEN contains(os, 'windows') THEN 'windows'
            WHEN contains(os, 'red hat') THEN 'linux' ELSE 'other' END AS os_family,
       hardware_status AS lifecycle_stage,
       CASE WHEN vm_memory_mb >= 16384 THEN 'large' WHEN vm_memory_mb >= 4096 THEN 'medium'
            WHEN vm_memory_mb < 4096 THEN 'small' END AS memory_band,
       count(*) AS vm_count
FROM vms LEFT JOIN register USING (vm_name) GROUP BY ALL
"""

VM_RESOURCE_USAGE = f"""
WITH {VMS}, {DETAILS},
disks AS (
    SELECT vm_name, count(*) AS disks, sum(disk_capacity_mb) AS mb FROM details WHERE detail_kind = 'disk' GROUP BY ALL
)
SELECT tag_customer, tag_environment, count(*) AS vm_count, coalesce(sum(cpus), 0)::BIGINT AS total_cpu,
       coalesce(sum(vm_memory_mb), 0) / 1024 AS memory_gb, coalesce(sum(vm_provisioned_mb), 0) / 1024 AS provisioned_gb,
       coalesce(sum(disks), 0)::BIGINT AS disk_count, coalesce(sum(mb), 0) / 1024 AS disk_gb
FROM vms LEFT JOIN disks USING (vm_name) GROUP BY ALL
"""

FOLDER_CAPACITY_TREE = f"""
WITH {VMS},
filed AS (
    SELECT *, [rtrim(part, ' ') FOR part IN string_split(coalesce(folder, ''), '/') IF rtrim(part, ' ') <> ''] AS parts
    FROM vms
)
SELECT '/' || coalesce(array_to_string(parts[:depth], '/'), '') AS folder_path, depth, count(*) AS vm_count,
       count(*) FILTER (depth = len(parts)) AS direct_vms, coalesce(sum(cpus), 0)::BIGINT AS total_cpu,
       coalesce(sum(vm_memory_mb), 0)::BIGINT AS memory_mb
FROM (SELECT *, unnest(range(len(parts) + 1))::INT AS depth FROM filed) GROUP BY folder_path, depth
"""

RECLAIMABLE_VMS = f"""
WITH {VMS}, {REGISTER}
SELECT vm_name,
       CASE WHEN hardware_status = 'retired' THEN 'retired'
            WHEN power_state = 'poweredoff' THEN 'powered_off' END AS reason,
       power_state, cluster_name, cpus, vm_memory_mb, vm_provisioned_mb, support_group, checked_out_date
FROM vms LEFT JOIN register USING (vm_name)
WHERE vm_name IS NOT NULL AND template_flag IS DISTINCT FROM 'true' AND reason IS NOT NULL
"""

TOOLS_VERSION_LAG = f"""
WITH {VMS}, {DETAILS},
tools AS (
    SELECT DISTINCT ON (vm_name) vm_name, rtrim(tools_version, ' ') AS text
    FROM details WHERE detail_kind = 'tools' ORDER BY record_id DESC
),
installed AS (
    SELECT cluster_name, count(*) AS vm_count,
           CASE WHEN regexp_full_match(text, '([0-9]{{1,9}}[.]){{0,2}}[0-9]{{1,9}}')
                THEN [coalesce(TRY_CAST(string_split(text, '.')[i] AS INT), 0) FOR i IN [1, 2, 3]] END AS numbers
    FROM vms LEFT JOIN tools USING (vm_name) GROUP BY cluster_name, numbers
)
SELECT cluster_name, numbers[1] || '.' || numbers[2] || '.' || numbers[3] AS tools_version, vm_count,
       CASE WHEN numbers IS NOT NULL
            THEN (SELECT count(DISTINCT other.numbers) FROM installed other WHERE other.numbers > own.numbers)
       END AS versions_behind
FROM installed own
"""
