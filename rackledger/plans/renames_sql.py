"""DuckDB SQL equivalents of the `renames` plans."""

from rackledger.estate.entities_sql import VM_ROWS

_NAME_HISTORY_CTE = """namings AS (
    SELECT DISTINCT * REPLACE (lower(rtrim(object_id, ' ')) AS object_id, lower(trim(vm_name, ' ')) AS vm_name)
    FROM vm_name_history
)"""

STALE_NAME_REFERENCES = f"""
WITH {VM_ROWS}, {_NAME_HISTORY_CTE},
known AS (FROM namings WHERE object_id IS NOT NULL),
machines (object_id, current_name) AS (
    SELECT object_id, first(vm_name ORDER BY valid_from DESC NULLS LAST, record_id DESC) FROM known GROUP BY object_id
    UNION ALL SELECT object_id, first(vm_name ORDER BY exported_at DESC, record_id DESC)
              FROM vm_rows ANTI JOIN known USING (object_id) WHERE object_id IS NOT NULL GROUP BY object_id
),
stale AS (
    SELECT vm_name AS stale_name, first(object_id ORDER BY valid_from DESC NULLS LAST, record_id DESC) AS object_id
    FROM known ANTI JOIN machines ON vm_name = current_name WHERE vm_name <> '' GROUP BY vm_name
),
uses (referrer, name) AS (
    SELECT 'server_lifecycle.vm_name', vm_name FROM server_lifecycle
    UNION ALL SELECT 'config_items.item_name', item_name FROM config_items
              WHERE lower(rtrim(item_class, ' ')) IN ('hardware', 'server')
    UNION ALL SELECT 'project_vms.vm_name', vm_name FROM project_vms
    UNION ALL SELECT 'service_records.server_name', server_name FROM service_records
    UNION ALL SELECT 'sustainability.resource_name', resource_name FROM sustainability
)
SELECT referrer, stale_name, object_id, current_name, count(*) AS row_count
FROM uses JOIN stale ON lower(trim(name, ' ')) = stale_name JOIN machines USING (object_id) GROUP BY ALL
"""

NAME_HISTORY_AUDIT = f"""
WITH {_NAME_HISTORY_CTE}
SELECT record_id, object_id, vm_name,
       CASE WHEN object_id IS NULL THEN 'no_machine' WHEN valid_from IS NULL THEN 'no_start'
            WHEN valid_to < valid_from THEN 'ends_before_start' WHEN valid_to IS NOT DISTINCT FROM next_from THEN NULL
            WHEN valid_to IS NULL THEN 'never_closed' WHEN next_from IS NULL THEN 'no_successor'
            WHEN valid_to > next_from THEN 'overlap' ELSE 'gap' END AS finding
FROM (SELECT *, lead(valid_from) OVER (PARTITION BY object_id ORDER BY valid_from NULLS FIRST, record_id) AS next_from
      FROM namings)
WHERE finding IS NOT NULL
"""
