"""DuckDB SQL equivalents of the queries in `capacity`."""

from rackledger.estate.entities_sql import HOST_ROWS, HOSTS, VM_ROWS, VMS

CLUSTER_HOST_TOTALS = f"""
WITH {HOST_ROWS}
SELECT cluster_key AS host_cluster, count(*) AS host_rows, count(DISTINCT host_key) AS nb_hosts,
       sum(cpus)::BIGINT AS total_cpus, sum(if(place = 1 AND host_key IS NOT NULL, cpus, 0))::BIGINT AS total_cpus_once
FROM (SELECT *, row_number() OVER (PARTITION BY cluster_key, host_key ORDER BY record_id DESC) AS place FROM host_rows)
GROUP BY cluster_key
"""

HARDWARE_SIGNATURE_CENSUS = f"""
WITH {HOSTS},
described AS (
    SELECT host_cluster, cpu_num, cpu_core,
           CASE WHEN manufacturer NOT LIKE 'vmware%' THEN string_split(manufacturer, ' ')[1] END AS vendor,
           CASE WHEN host_model NOT LIKE 'vmware%' THEN string_split(host_model, '-')[-1] END AS model_suffix,
           count(DISTINCT (vendor, model_suffix, cpu_num, cpu_core)) OVER (PARTITION BY host_cluster) AS kinds
    FROM hosts
)
SELECT vendor, model_suffix, cpu_num, cpu_core, count(*) AS host_count, count(DISTINCT host_cluster) AS cluster_count,
       count(DISTINCT host_cluster) FILTER (kinds > 1) AS mixed_clusters,
       count(*) / (SELECT count(*) FROM hosts) AS host_share
FROM described GROUP BY vendor, model_suffix, cpu_num, cpu_core
"""

HOST_OVERCOMMIT = f"""
WITH {HOSTS}, {VMS},
loaded AS (
    SELECT host AS host_name, host_cluster, cpu_num::BIGINT * cpu_core AS cores, host_memory_mb,
           count(v.record_id) AS vm_count, coalesce(sum(cpus), 0)::BIGINT AS vm_cpus,
           coalesce(sum(v.vm_memory_mb), 0)::BIGINT AS vm_memory_mb
    FROM hosts LEFT JOIN (FROM vms WHERE power_state = 'poweredon') v USING (host) GROUP BY ALL
)
SELECT * EXCLUDE (cores, host_memory_mb), if(cores > 0, vm_cpus / cores, NULL) AS cpu_ratio,
       if(host_memory_mb > 0, vm_memory_mb / host_memory_mb, NULL) AS memory_ratio
FROM loaded
"""

CLUSTER_FAILOVER_HEADROOM = f"""
WITH {HOSTS}, {VMS},
members (cluster_name, offered, needed) AS (
    SELECT host_cluster, coalesce(host_memory_mb, 0), NULL FROM hosts
    UNION ALL SELECT cluster_name, NULL, vm_memory_mb FROM vms WHERE power_state = 'poweredon'
)
SELECT cluster_name, count(offered) AS host_count, coalesce(sum(offered), 0)::BIGINT AS host_memory_mb,
       coalesce(max(offered), 0) AS reserve_mb, coalesce(sum(needed), 0)::BIGINT AS demand_mb,
       host_memory_mb - reserve_mb - demand_mb AS headroom_mb, host_count >= 2 AND headroom_mb >= 0 AS survives
FROM members WHERE cluster_name IS NOT NULL GROUP BY cluster_name
"""

CAPACITY_ROLLUP = f"""
WITH {VMS}
SELECT CASE grouping(data_center, cluster_name, host)
           WHEN 0 THEN 'host' WHEN 1 THEN 'cluster' WHEN 3 THEN 'data_center' ELSE 'estate' END AS rollup_level,
       data_center, cluster_name, host AS host_name, count(*) AS vm_count,
       count(*) FILTER (power_state = 'poweredon') AS running_vms, coalesce(sum(cpus), 0)::BIGINT AS total_cpu,
       coalesce(sum(vm_memory_mb), 0)::BIGINT AS memory_mb,
       coalesce(sum(vm_provisioned_mb), 0)::BIGINT AS provisioned_mb
FROM vms GROUP BY ROLLUP (data_center, cluster_name, host)
"""

CLUSTER_CAPACITY_COEFFICIENT = f"""
WITH {VMS}
SELECT *, weighted_capacity / nullif(sum(weighted_capacity) OVER (), 0) AS coefficient
FROM (
    SELECT cluster_name, count(*) AS vm_count, coalesce(sum(cpus), 0)::BIGINT AS total_cpu,
           coalesce(sum(vm_memory_mb // 1024), 0)::BIGINT AS total_memory_gb,
           total_cpu + total_memory_gb / 4 AS weighted_capacity
    FROM vms GROUP BY cluster_name
)
"""

CLUSTER_CAPACITY_RUNWAY = f"""
WITH {HOSTS}, {VM_ROWS},
states AS (
    SELECT DISTINCT ON (x, object_id) x, cluster_name, power_state, vm_memory_mb
    FROM range(-55, 1) days(x)
    JOIN vm_rows ON exported_at::DATE <= (SELECT max(exported_at)::DATE FROM vm_info) + x::INT
    WHERE object_id IS NOT NULL ORDER BY exported_at DESC, record_id DESC
),
daily AS (
    SELECT cluster_name, x, coalesce(sum(vm_memory_mb), 0) AS y FROM states WHERE power_state = 'poweredon' GROUP BY ALL
),
trends AS (
    SELECT cluster_name, sum(y) FILTER (x = 0) AS demand_mb,
           (count(*) * sum(x * y) - sum(x) * sum(y))
           / nullif(count(*) * sum(x * x) - sum(x) * sum(x), 0) AS growth_mb_per_day
    FROM daily GROUP BY cluster_name
),
supply AS (
    SELECT host_cluster AS cluster_name, count(*) AS host_count,
           sum(coalesce(host_memory_mb, 0)) - max(coalesce(host_memory_mb, 0)) AS surviving_mb
    FROM hosts GROUP BY host_cluster
)
SELECT cluster_name, (coalesce(surviving_mb, 0) - coalesce(demand_mb, 0))::BIGINT AS headroom_mb, growth_mb_per_day,
       CASE WHEN coalesce(host_count, 0) < 2 OR headroom_mb < 0 THEN 0
            WHEN growth_mb_per_day > 0 THEN headroom_mb / growth_mb_per_day END AS days_left
FROM supply FULL JOIN trends USING (cluster_name) WHERE cluster_name IS NOT NULL
"""
