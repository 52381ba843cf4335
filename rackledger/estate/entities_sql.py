"""DuckDB common table expressions (CTEs) for the estate's entities, shared by the jobs' SQL queries."""

VM_ROWS = """vm_rows AS (
    SELECT lower(trim(vm_name, ' ')) AS vm_name,
           lower(rtrim(COLUMNS(['power_state', 'template_flag', 'folder', 'data_center', 'cluster_name', 'host_name',
                                'os', 'object_id', 'tag_environment', 'tag_customer']), ' ')),
           lower(rtrim(string_split(vm_info.host_name, '.')[1], ' ')) AS host,
           CASE WHEN instr(vm_path, ']') > instr(vm_path, '[')
                THEN lower(rtrim(vm_path[instr(vm_path, '[') + 1 : instr(vm_path, ']') - 1], ' '))
           END AS datastore_name,
           record_id, exported_at, cpus, nics, num_virtual_disks, vm_memory_mb, vm_provisioned_mb
    FROM vm_info
)"""

VMS = f"""{VM_ROWS},
vms AS (
    FROM vm_rows
    QUALIFY row_number() OVER (PARTITION BY vm_name ORDER BY power_state DESC NULLS LAST, record_id DESC) = 1
)"""

DETAILS = """details AS (
    SELECT DISTINCT * REPLACE (lower(rtrim(vm_name, ' ')) AS vm_name, lower(rtrim(detail_kind, ' ')) AS detail_kind)
    FROM vm_details
)"""

REGISTER = """register AS (
    FROM (SELECT lower(rtrim(COLUMNS(['vm_name', 'hardware_status', 'support_group']), ' ')),
                 checked_out_date, record_id
          FROM server_lifecycle)
    QUALIFY row_number() OVER (PARTITION BY vm_name ORDER BY record_id DESC) = 1
)"""

HOSTS = """hosts AS (
    FROM (SELECT lower(rtrim(string_split(host_name, '.')[1], ' ')) AS host,
                 lower(rtrim(COLUMNS(['host_cluster', 'manufacturer', 'host_model']), ' ')),
                 cpu_num, cpu_core, host_memory_mb, record_id
          FROM host_info WHERE host_name IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY host ORDER BY record_id DESC) = 1
)"""

HOST_ROWS = """host_rows AS (
    SELECT *, lower(rtrim(host_cluster, ' ')) AS cluster_key, lower(rtrim(host_name, ' ')) AS host_key,
           if(regexp_full_match(num_cpu, ' *[+-]?[0-9]+ *'), coalesce(TRY_CAST(num_cpu AS INT), 0), 0) AS cpus,
           CASE WHEN lower(manufacturer) NOT LIKE 'vmware%' THEN string_split(manufacturer, ' ')[1] END AS first_word,
           CASE WHEN lower(host_model) NOT LIKE 'vmware%'
                THEN string_split(host_model, '-')[-1] END AS last_two_segments
    FROM host_info
)"""

VOLUMES = """volumes AS (
    FROM (SELECT * REPLACE (lower(rtrim(datastore_name, ' ')) AS datastore_name) FROM datastores)
    WHERE datastore_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY datastore_name ORDER BY record_id DESC) = 1
)"""

ADAPTER_SLOTS = """slots AS (
    SELECT *, lower(rtrim(host_name, ' ')) AS host_key,
           row_number() OVER (PARTITION BY host_key
                              ORDER BY lower(rtrim(device, ' ')) NULLS FIRST, device NULLS FIRST,
                                       worldwide_name NULLS FIRST, adapter_status NULLS FIRST)::INT AS slot
    FROM host_adapters WHERE coalesce(device, worldwide_name, adapter_status) IS NOT NULL
)"""

READINGS = """readings AS (
    SELECT DISTINCT * REPLACE (lower(rtrim(resource_name, ' ')) AS resource_name) FROM sustainability
)"""

VALID_READINGS = f"""{READINGS},
usable AS (FROM readings WHERE measured_at IS NOT NULL AND energy_wh >= 0)"""

ASSETS = """items AS (
    SELECT *, lower(rtrim(item_class, ' ')) AS class, lower(rtrim(item_name, ' ')) AS resource_name,
           coalesce(class = 'server' AND lower(rtrim(environment, ' ')) = 'shared'
                    AND lower(rtrim(company, ' ')) = 'co0001', false) AS overridden,
           CASE WHEN class = 'hardware' THEN company
                WHEN overridden THEN user_company ELSE display_company END AS sought
    FROM config_items WHERE class IN ('hardware', 'server')
),
assets AS (
    SELECT i.*, c.sys_id AS company_id, company_name, company_cluster, company_code
    FROM items i
    LEFT JOIN (SELECT *, 'hardware' AS class, sys_id AS offered FROM companies
               UNION ALL SELECT *, 'server', company_name FROM companies) c
           ON i.class = c.class AND lower(rtrim(sought, ' ')) = lower(rtrim(offered, ' '))
)"""

OWNERS = f"""{ASSETS},
picked AS (
    SELECT resource_name, class, lower(rtrim(COLUMNS(['company_name', 'company_cluster']), ' '))
    FROM assets WHERE resource_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY resource_name, class ORDER BY sys_id DESC, company_id DESC) = 1
),
owners AS (
    SELECT resource_name, h.company_name AS hardware_client, s.company_name AS server_client,
           coalesce(s.company_name, h.company_name) AS client,
           coalesce(s.company_cluster, h.company_cluster) AS client_cluster
    FROM (FROM picked WHERE class = 'hardware') h FULL JOIN (FROM picked WHERE class = 'server') s USING (resource_name)
)"""

BOOKINGS = r"""all_bookings AS (
    SELECT *,
           CASE WHEN project_ref IS NULL THEN '-'
                WHEN len(string_split(project_ref, '-')) > 4
                THEN array_to_string(string_split(rtrim(project_ref, ' '), '-')[4:], '-')
                WHEN len(string_split(project_ref, '-')) = 3 THEN rtrim(project_ref, ' ') END AS lios,
           CASE rtrim(high_availability, ' ') WHEN '0' THEN 'Monosite' WHEN '1' THEN 'Bisite' END AS site_type,
           CASE WHEN trim(vm_cpus, ' ') = '' THEN 0
                WHEN regexp_full_match(vm_cpus, ' *[+-]?[0-9]+ *') THEN TRY_CAST(vm_cpus AS INT) END AS cpus,
           CASE WHEN trim(vm_memory_gb, ' ') = '' THEN 0
                WHEN regexp_full_match(vm_memory_gb, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                     AND isfinite(TRY_CAST(vm_memory_gb AS DOUBLE))
                THEN TRY_CAST(vm_memory_gb AS DOUBLE) END AS memory_gb
    FROM project_vms
),
bookings AS (FROM all_bookings WHERE lower(rtrim(install_status, ' ')) <> 'retired')"""

SERVICE_ROWS = """records AS (
    SELECT record_id, lower(rtrim(COLUMNS(* EXCLUDE (record_id)), ' ')),
           TRY_CAST(regexp_extract(service_records.service_criticality, '^[1-4]') AS INT) AS level
    FROM service_records
)"""
