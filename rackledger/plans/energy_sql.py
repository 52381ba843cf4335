"""DuckDB SQL reference queries for the `energy` plans."""

from rackledger.estate.entities_sql import (
    ASSETS,
    HOSTS,
    OWNERS,
    VALID_READINGS,
    VM_ROWS,
    VMS,
)

ASSET_COMPANY_REGISTER = f"""
WITH {ASSETS}
SELECT sys_id AS item_id, item_class, item_name, environment, overridden,
       company_id, company_name, company_cluster, company_code
FROM assets
"""

RESOURCE_OWNERSHIP = f"WITH {OWNERS} SELECT *, (hardware_client <> server_client) IS TRUE AS disputed FROM owners"

CLIENT_ENERGY_MONTHLY = f"""
WITH {OWNERS}, {VALID_READINGS},
months AS (
    SELECT client, client_cluster, date_trunc('month', measured_at)::DATE AS month_start, count(*) AS readings,
           count(DISTINCT resource_name) AS resources, sum(energy_wh)::BIGINT AS energy_wh,
           coalesce(sum(co2_g) FILTER (isfinite(co2_g)), 0) AS co2_g
    FROM usable LEFT JOIN owners USING (resource_name) GROUP BY ALL
)
SELECT m.*, m.energy_wh - p.energy_wh AS change_wh
FROM months m LEFT JOIN months p
  ON m.client IS NOT DISTINCT FROM p.client AND m.client_cluster IS NOT DISTINCT FROM p.client_cluster
 AND m.month_start = p.month_start + INTERVAL 1 MONTH
"""

CLIENT_TOP_CONSUMERS = f"""
WITH {OWNERS}, {VALID_READINGS},
totals AS (
    SELECT client, resource_name, sum(energy_wh)::BIGINT AS energy_wh
    FROM usable LEFT JOIN owners USING (resource_name) WHERE resource_name IS NOT NULL GROUP BY ALL
)
SELECT client, (row_number() OVER (PARTITION BY client ORDER BY energy_wh DESC, resource_name))::INT AS rank_no,
       resource_name, energy_wh, energy_wh / nullif(sum(energy_wh) OVER (PARTITION BY client), 0) AS energy_share
FROM totals QUALIFY rank_no <= 10
"""

CLUSTER_ENERGY_AS_OF = f"""
WITH {VM_ROWS}, {VALID_READINGS},
charged AS (
    SELECT DISTINCT ON (reading_id) record_id IS NOT NULL AS placed, cluster_name, measured_at, energy_wh
    FROM usable LEFT JOIN (FROM vm_rows WHERE power_state = 'poweredon')
      ON vm_name = resource_name AND exported_at <= measured_at
    ORDER BY exported_at DESC, record_id DESC
)
SELECT placed, cluster_name, date_trunc('month', measured_at)::DATE AS month_start, count(*) AS readings,
       sum(energy_wh)::BIGINT AS energy_wh
FROM charged GROUP BY ALL
"""

HOST_ENERGY_ALLOCATION = f"""
WITH {HOSTS}, {VMS}, {VALID_READINGS},
metered AS (SELECT host, sum(energy_wh) AS wh FROM hosts JOIN usable ON resource_name = host GROUP BY host),
tenants AS (
    SELECT host, tag_customer, sum(cpus) AS n FROM vms WHERE power_state = 'poweredon' AND cpus > 0 GROUP BY ALL
)
SELECT host AS host_name, tag_customer, coalesce(n, 0)::BIGINT AS cpus,
       wh * coalesce(n / sum(n) OVER (PARTITION BY host), 1) AS energy_wh
FROM metered LEFT JOIN tenants USING (host)
"""
