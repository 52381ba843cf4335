"""DuckDB SQL equivalents of the checks in `validation`."""

from rackledger.estate.entities_sql import BOOKINGS
from rackledger.sources.schemas import SCHEMAS, TEXT

_COLUMN_PROFILE = """
SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
       count(*) FILTER ({name} IS NULL) AS null_count,
       if({is_text}, count(*) FILTER (regexp_full_match({name}::VARCHAR, ' *')), NULL) AS blank_count,
       if({is_text}, count(*) FILTER (regexp_matches({name}::VARCHAR, '^ +[^ ]|[^ ] +$')), NULL) AS padded_count,
       if({is_text}, max(length({name}::VARCHAR))::INT, NULL) AS max_length
FROM {table}
"""

SOURCE_SCAN_VALIDATION = "UNION ALL".join(
    _COLUMN_PROFILE.format(table=table, name=field.name, is_text=field.dataType == TEXT)
    for table, schema in SCHEMAS.items()
    for field in schema
)

STRICT_INPUT_QUARANTINE = f"""
WITH {BOOKINGS},
offences (table_name, column_name, bad_value) AS (
    SELECT 'vm_info', 'host_name', host_name FROM vm_info WHERE host_name NOT LIKE '%.%'
    UNION ALL SELECT 'vm_info', 'visdk_server', visdk_server FROM vm_info WHERE visdk_server NOT LIKE '%.%'
    UNION ALL SELECT 'vm_info', 'vm_path', vm_path FROM vm_info
              WHERE instr(vm_path, ']') = 0 OR instr(vm_path, ']') < instr(vm_path, '[')
    UNION ALL SELECT 'host_info', 'num_cpu', num_cpu FROM host_info
              WHERE trim(num_cpu, ' ') <> ''
                AND NOT (regexp_full_match(num_cpu, ' *[+-]?[0-9]+ *') AND TRY_CAST(num_cpu AS INT) IS NOT NULL)
    UNION ALL SELECT 'project_vms', 'vm_cpus', vm_cpus FROM all_bookings WHERE cpus IS NULL
    UNION ALL SELECT 'project_vms', 'vm_memory_gb', vm_memory_gb FROM all_bookings WHERE memory_gb IS NULL
    UNION ALL SELECT 'project_vms', 'project_ref', project_ref FROM project_vms
              WHERE length(project_ref) - length(replace(project_ref, '-', '')) IN (0, 1, 3)
)
SELECT *, count(*) AS row_count FROM offences WHERE bad_value IS NOT NULL GROUP BY ALL
"""
