"""DuckDB SQL reference queries for the `history` plans."""

from rackledger.estate.entities_sql import VM_ROWS

VM_SNAPSHOT_DIFF = f"""
WITH {VM_ROWS},
o AS (SELECT DISTINCT ON (vm_name) * FROM vm_rows WHERE exported_at < '2024-01-01'
      ORDER BY power_state DESC NULLS LAST, record_id DESC),
n AS (SELECT DISTINCT ON (vm_name) * FROM vm_rows WHERE exported_at < '2024-02-01'
      ORDER BY power_state DESC NULLS LAST, record_id DESC)
SELECT n.vm_name, if(o.record_id IS NULL, 'added', 'changed') AS change_kind,
       CASE WHEN o.record_id IS NOT NULL THEN concat_ws(',',
           if(o.power_state IS DISTINCT FROM n.power_state, 'power_state', NULL),
           if(o.cluster_name IS DISTINCT FROM n.cluster_name, 'cluster_name', NULL),
           if(o.host_name IS DISTINCT FROM n.host_name, 'host_name', NULL),
           if(o.cpus IS DISTINCT FROM n.cpus, 'cpus', NULL),
           if(o.vm_memory_mb IS DISTINCT FROM n.vm_memory_mb, 'vm_memory_mb', NULL),
           if(o.vm_provisioned_mb IS DISTINCT FROM n.vm_provisioned_mb, 'vm_provisioned_mb', NULL),
           if(o.os IS DISTINCT FROM n.os, 'os', NULL)) END AS differing,
       o.record_id AS old_record_id, n.record_id AS new_record_id
FROM n LEFT JOIN o ON n.vm_name IS NOT DISTINCT FROM o.vm_name
WHERE differing IS DISTINCT FROM ''
"""

VM_CHANGE_HISTORY = f"""
WITH {VM_ROWS},
states AS (
    SELECT DISTINCT ON (object_id, exported_at) * FROM vm_rows WHERE object_id IS NOT NULL ORDER BY record_id DESC
),
changes AS (
    SELECT *, (power_state, cluster_name, host_name, cpus, vm_memory_mb) AS state FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY object_id ORDER BY exported_at)
)
SELECT object_id, (row_number() OVER machine)::INT AS version_no, exported_at AS valid_from,
       lead(exported_at) OVER machine AS valid_to, power_state, cluster_name, host_name, cpus, vm_memory_mb
FROM changes WINDOW machine AS (PARTITION BY object_id ORDER BY exported_at)
"""

CLUSTER_DAILY_CAPACITY = f"""
WITH {VM_ROWS},
days AS (SELECT unnest(generate_series(DATE '2023-12-01', DATE '2024-01-31', INTERVAL 1 DAY))::DATE AS report_date),
states AS (
    SELECT DISTINCT ON (report_date, object_id) report_date, cluster_name, power_state, cpus, vm_memory_mb
    FROM days JOIN vm_rows ON exported_at::DATE <= report_date
    WHERE object_id IS NOT NULL ORDER BY exported_at DESC, record_id DESC
)
SELECT report_date, cluster_name, count(*) AS running_vms, coalesce(sum(cpus), 0)::BIGINT AS total_cpu,
       coalesce(sum(vm_memory_mb), 0)::BIGINT AS memory_mb
FROM states WHERE power_state = 'poweredon' GROUP BY ALL
"""

LIFECYCLE_MONTHLY_FLEET = """
WITH machines AS (
    SELECT lower(rtrim(support_group, ' ')) AS team, date_trunc('month', created_date) AS entered,
           date_trunc('month', checked_out_date) AS exited
    FROM server_lifecycle WHERE created_date IS NOT NULL AND (checked_out_date < created_date) IS NOT TRUE
),
months AS (
    SELECT team AS support_group,
           unnest(generate_series(min(entered), max(greatest(entered, exited)), INTERVAL 1 MONTH))::DATE AS month_start
    FROM machines GROUP BY team
)
SELECT support_group, month_start, count(*) FILTER (entered = month_start) AS created,
       count(*) FILTER (exited = month_start) AS checked_out,
       count(*) FILTER (entered <= month_start) - count(*) FILTER (exited <= month_start) AS in_service
FROM months JOIN machines ON team IS NOT DISTINCT FROM support_group GROUP BY support_group, month_start
"""
