"""DuckDB SQL equivalents of the `services` plans."""

from rackledger.estate.entities_sql import SERVICE_ROWS, VMS

SERVICE_OFFERING_JOIN = """
SELECT record_id, service_id, service_name, parent_offering_id,
       sys_id AS offering_id, item_name AS offering_name, company AS offering_company
FROM service_records LEFT JOIN (FROM config_items WHERE lower(rtrim(item_class, ' ')) = 'offering')
  ON lower(rtrim(sys_id, ' ')) = lower(rtrim(parent_offering_id, ' '))
"""

SERVICE_RESILIENCE = f"""
WITH {SERVICE_ROWS}, {VMS},
clusters AS (
    SELECT DISTINCT ON (name) lower(rtrim(cluster_name, ' ')) AS name, rtrim(high_availability, ' ') = '1' AS bisite
    FROM cluster_info ORDER BY record_id DESC
)
SELECT service_id, min(level) AS own_level, count(DISTINCT vm_name) AS vm_count, count(DISTINCT host) AS host_count,
       count(DISTINCT vm_name) FILTER (bisite) AS bisite_vms,
       CASE WHEN host_count = 0 THEN 'unknown' WHEN host_count = 1 THEN 'single_host'
            WHEN bisite_vms = 0 THEN 'no_bisite' ELSE 'spread' END AS exposure
FROM records LEFT JOIN vms ON vm_name = server_name LEFT JOIN clusters ON name = cluster_name
WHERE service_id IS NOT NULL GROUP BY service_id
"""

APPLICATION_FOOTPRINT = f"""
WITH {SERVICE_ROWS}, {VMS},
pairs AS (
    SELECT server_name, app_name, count(*) OVER (PARTITION BY server_name) AS apps
    FROM records WHERE server_name IS NOT NULL GROUP BY server_name, app_name
)
SELECT app_name, count(*) AS server_count, count(vm_name) AS known_vms, coalesce(sum(vms.cpus / apps), 0) AS cpus,
       coalesce(sum(vm_memory_mb / apps), 0) AS memory_mb
FROM pairs LEFT JOIN vms ON vm_name = server_name GROUP BY app_name
"""

_GRAPH = f"""{SERVICE_ROWS},
links AS (
    FROM (SELECT parent_service_ref AS src, service_id AS dst FROM records
          UNION SELECT service_id, child_service_ref FROM records)
    WHERE src <> dst
),
services AS (
    SELECT service_id, min(level) AS own_level
    FROM (SELECT service_id, level FROM records UNION ALL SELECT child_service_ref, NULL FROM records
          UNION ALL SELECT parent_service_ref, NULL FROM records)
    WHERE service_id IS NOT NULL GROUP BY service_id
),
reach (src, dst) AS (FROM links UNION SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src)"""

SERVICE_DEPENDENCY_CLOSURE = f"""
WITH RECURSIVE {_GRAPH},
paths (src, dst, hops) USING KEY (src, dst) AS (
    SELECT *, 1 FROM links
    UNION ALL
    SELECT DISTINCT p.src, l.dst, p.hops + 1 FROM paths p JOIN links l ON p.dst = l.src
    ANTI JOIN recurring.paths seen ON seen.src = p.src AND seen.dst = l.dst
)
SELECT src AS service_id, dst AS depends_on, hops FROM paths WHERE src <> dst
"""

SERVICE_MOVE_GROUPS = f"""
WITH RECURSIVE {_GRAPH},
labels (service_id, group_id) USING KEY (service_id) AS (
    SELECT service_id, service_id FROM services
    UNION ALL
    SELECT dst, min(offer.group_id) FROM labels offer
    JOIN (FROM links UNION SELECT dst, src FROM links) ON src = offer.service_id
    JOIN recurring.labels held ON held.service_id = dst AND offer.group_id < held.group_id GROUP BY dst
)
SELECT * FROM labels JOIN (
    SELECT group_id, count(DISTINCT service_id) AS group_size, count(DISTINCT server_name) AS group_servers
    FROM labels LEFT JOIN records USING (service_id) GROUP BY group_id
) USING (group_id)
"""

SERVICE_EFFECTIVE_CRITICALITY = f"""
WITH RECURSIVE {_GRAPH},
inherited AS (
    SELECT dst AS service_id, min(own_level) AS level FROM reach JOIN services ON service_id = src GROUP BY dst
)
SELECT service_id, own_level, least(own_level, level) AS effective_level,
       effective_level IS NOT NULL AND (own_level IS NULL OR own_level > effective_level) AS underrated
FROM services LEFT JOIN inherited USING (service_id)
"""

SERVICE_DEPENDENCY_CYCLES = f"""
WITH RECURSIVE {_GRAPH}
SELECT src AS service_id, min(dst) AS circle_id, count(*) AS circle_size
FROM (FROM reach INTERSECT SELECT dst, src FROM reach) GROUP BY src
"""

SERVICE_STARTUP_WAVES = f"""
WITH RECURSIVE {_GRAPH},
blocked AS (SELECT src FROM reach WHERE dst IN (SELECT src FROM reach WHERE src = dst)),
orderable AS MATERIALIZED (FROM links ANTI JOIN blocked USING (src)),
chains (service_id, length) AS (
    SELECT service_id, 0 FROM services ANTI JOIN links ON src = service_id
    UNION SELECT src, length + 1 FROM chains JOIN orderable ON dst = service_id
)
SELECT service_id, (SELECT count(*) FROM links WHERE src = service_id) AS dependencies,
       (SELECT max(length) FROM chains c WHERE c.service_id = s.service_id) AS wave
FROM services s
"""

HOST_FAILURE_IMPACT = f"""
WITH RECURSIVE {_GRAPH}, {VMS},
direct AS (
    SELECT DISTINCT host, service_id FROM vms JOIN records ON server_name = vm_name WHERE service_id IS NOT NULL
),
affected AS (FROM direct UNION SELECT host, src FROM direct JOIN reach ON dst = service_id)
SELECT host AS host_name, count(*) AS vm_count,
       (SELECT count(*) FROM direct d WHERE d.host = v.host) AS direct_services,
       (SELECT count(*) FROM affected a WHERE a.host = v.host) AS affected_services
FROM vms v WHERE host IS NOT NULL GROUP BY host
"""
