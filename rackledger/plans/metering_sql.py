"""DuckDB SQL equivalents of the `metering` plans."""

from rackledger.estate.entities_sql import HOSTS, READINGS, VALID_READINGS, VMS

HOURLY_ENERGY_PROFILE = f"""
WITH {VALID_READINGS},
spans AS (SELECT *, measured_at + to_seconds(interval_s) AS ended_at FROM usable WHERE interval_s BETWEEN 1 AND 86400),
hours AS (SELECT *, unnest(range(date_trunc('hour', measured_at), ended_at, INTERVAL 1 HOUR)) AS hour_start FROM spans)
SELECT hour_start, count(*) AS readings,
       sum(energy_wh / interval_s
           * epoch(least(ended_at, hour_start + INTERVAL 1 HOUR) - greatest(measured_at, hour_start))) AS energy_wh
FROM hours GROUP BY hour_start
"""

READING_GAPS = f"""
WITH {READINGS},
steps AS (
    SELECT resource_name, unnest([measured_at, measured_at + to_seconds(interval_s)]) AS moment, unnest([1, -1]) AS step
    FROM readings WHERE resource_name IS NOT NULL AND measured_at IS NOT NULL AND interval_s > 0
),
levels AS (
    SELECT resource_name, moment AS gap_start, lead(moment) OVER timeline AS gap_end,
           sum(sum(step)) OVER timeline AS covering
    FROM steps GROUP BY resource_name, moment WINDOW timeline AS (PARTITION BY resource_name ORDER BY moment)
)
SELECT resource_name, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_s
FROM levels WHERE covering = 0 AND gap_end > gap_start + INTERVAL 1 HOUR
"""

_VM_LOADS = f"""
WITH {VMS}, {READINGS}
SELECT * FROM (
    SELECT vm_name, cluster_name, cpus, vm_memory_mb, count(*) AS readings, avg(cpu_pct) AS mean_cpu_pct,
           list(cpu_pct ORDER BY cpu_pct)[(95 * count(*) + 99) // 100] AS p95_cpu_pct
    FROM vms JOIN readings ON resource_name = vm_name
    WHERE power_state = 'poweredon' AND cpu_pct BETWEEN 0 AND 100 GROUP BY ALL
) WHERE readings >= 14
"""

UNDERUTILIZED_VMS = f"SELECT * FROM ({_VM_LOADS}) WHERE p95_cpu_pct < 10"

VM_RIGHTSIZING = f"""
SELECT vm_name, cluster_name, cpus, p95_cpu_pct, greatest(ceil(cpus * p95_cpu_pct / 70), 1)::BIGINT AS suggested_cpus
FROM ({_VM_LOADS}) WHERE cpus > 0 AND suggested_cpus <> cpus
"""

ENERGY_OUTLIERS = f"""
WITH {VALID_READINGS},
centred AS (
    SELECT *, quantile_disc(energy_wh, 0.5) OVER peers AS median_wh FROM usable WHERE resource_name IS NOT NULL
    WINDOW peers AS (PARTITION BY resource_name, interval_s) QUALIFY count(*) OVER peers >= 14
)
SELECT reading_id, resource_name, measured_at, energy_wh, median_wh,
       quantile_disc(abs(energy_wh - median_wh), 0.5) OVER (PARTITION BY resource_name, interval_s) AS deviation_wh
FROM centred QUALIFY abs(energy_wh - median_wh) > 10 * greatest(deviation_wh, 1)::HUGEINT
"""

HOST_POWER_MODEL = f"""
WITH {HOSTS}, {READINGS}
SELECT host_model, count(DISTINCT host) AS host_count, count(*) AS readings,
       if(count(DISTINCT cpu_pct) > 1, regr_intercept(energy_wh / interval_s * 3600, cpu_pct), NULL) AS idle_watts,
       if(count(DISTINCT cpu_pct) > 1, regr_slope(energy_wh / interval_s * 3600, cpu_pct), NULL) AS watts_per_pct
FROM hosts JOIN readings ON resource_name = host
WHERE interval_s > 0 AND energy_wh >= 0 AND cpu_pct BETWEEN 0 AND 100 GROUP BY host_model
"""
