"""DuckDB SQL equivalents of the `projects` plans."""

from rackledger.estate.entities_sql import BOOKINGS, VALID_READINGS, VMS

PROJECT_PARTITION_TOTALS = f"""
WITH {BOOKINGS}
SELECT vm_name, lower(b.lios) AS lios, site_type, cpus, memory_gb,
       (sum(cpus) OVER project)::BIGINT AS total_cpu, sum(memory_gb) OVER project AS total_memory_gb
FROM bookings b WINDOW project AS (PARTITION BY lower(b.lios), site_type)
"""

PROJECT_DISTINCT_ROWS = """
SELECT min(COLUMNS(* EXCLUDE (content))), count(*) AS copies
FROM (SELECT *, [lower(rtrim(value, ' ')) FOR value IN [*COLUMNS(*)]] AS content FROM project_vms) GROUP BY content
"""

PROJECT_ENERGY = f"""
WITH {BOOKINGS}, {VALID_READINGS},
pairs AS (SELECT DISTINCT lower(rtrim(COLUMNS(['vm_name', 'lios']), ' ')) FROM bookings WHERE vm_name IS NOT NULL),
shares AS (
    SELECT lios, (SELECT sum(energy_wh) FROM usable WHERE resource_name = vm_name)
                 / count(*) OVER (PARTITION BY vm_name) AS share
    FROM pairs
)
SELECT lios, count(*) AS vm_count, count(share) AS metered_vms, coalesce(sum(share), 0) AS energy_wh
FROM shares GROUP BY lios
"""

PROJECT_BOOKING_DRIFT = f"""
WITH {BOOKINGS}, {VMS}
SELECT lower(lios) AS lios, count(*) AS bookings, count(*) - count(record_id) AS unknown_vms,
       count(*) FILTER (v.cpus <> b.cpus OR vm_memory_mb <> memory_gb * 1024) AS resized,
       coalesce(sum(v.cpus::BIGINT - b.cpus), 0)::BIGINT AS extra_cpus,
       coalesce(sum(vm_memory_mb / 1024 - memory_gb), 0) AS extra_memory_gb
FROM bookings b LEFT JOIN vms v ON v.vm_name = lower(rtrim(b.vm_name, ' ')) GROUP BY ALL
"""
