"""DuckDB SQL equivalents of the reports in `storage`."""

from rackledger.estate.entities_sql import HOSTS, VMS, VOLUMES
from rackledger.plans.steps_sql import UNPIVOT_SLOTS

HBA_UNPIVOT = (
    f"SELECT host_key AS host_name, slot, cell_name, cell_value FROM ({UNPIVOT_SLOTS})"
)

HBA_PATH_REDUNDANCY = f"""
WITH {HOSTS}, {VMS},
paths AS (
    SELECT lower(rtrim(string_split(host_name, '.')[1], ' ')) AS host, nullif(lower(rtrim(device, ' ')), '') AS device,
           lower(rtrim(adapter_status, ' ')) = 'online' AS online
    FROM host_adapters
)
SELECT * FROM (
    SELECT host AS host_name, host_cluster,
           (SELECT count(DISTINCT device) FROM paths p WHERE p.host = h.host) AS adapters,
           (SELECT count(DISTINCT device) FROM paths p WHERE p.host = h.host AND online) AS online_adapters,
           (SELECT count(*) FROM vms v WHERE v.host = h.host AND power_state = 'poweredon') AS running_vms
    FROM hosts h
) WHERE online_adapters < 2
"""

DATASTORE_USAGE = f"""
WITH {VMS}, {VOLUMES}
SELECT datastore_name, count(vms.record_id) AS vm_count, coalesce(sum(vm_provisioned_mb), 0) / 1024 AS provisioned_gb,
       capacity_mb / 1024 AS capacity_gb, if(capacity_mb > 0, provisioned_gb / capacity_gb, NULL) AS provisioned_ratio
FROM volumes LEFT JOIN vms USING (datastore_name) GROUP BY datastore_name, capacity_mb
"""

STORAGE_BAY_CAPACITY = f"""
WITH {VMS}, {VOLUMES},
housed AS (SELECT *, lower(rtrim(address[21:24], ' ')) AS bay FROM volumes),
bays AS (
    SELECT bay, count(*) AS datastore_count, coalesce(sum(capacity_mb), 0)::BIGINT AS capacity_mb,
           coalesce(sum(free_space_mb), 0)::BIGINT AS free_space_mb
    FROM housed GROUP BY bay
),
users AS (
    SELECT bay, count(vms.record_id) AS vm_count, count(DISTINCT cluster_name) AS cluster_count
    FROM housed LEFT JOIN vms USING (datastore_name) GROUP BY bay
)
SELECT bays.*, vm_count, cluster_count FROM bays JOIN users ON bays.bay IS NOT DISTINCT FROM users.bay
"""

STORAGE_FAILURE_DOMAINS = f"""
WITH RECURSIVE {VMS},
uses AS (SELECT cluster_name, nullif(datastore_name, '') AS datastore FROM vms WHERE cluster_name IS NOT NULL),
ties AS (SELECT DISTINCT a.cluster_name AS near, b.cluster_name AS far FROM uses a JOIN uses b USING (datastore)),
tied (cluster_name, other) AS (
    SELECT cluster_name, cluster_name FROM uses UNION SELECT cluster_name, far FROM tied JOIN ties ON other = near
),
members AS (SELECT cluster_name, min(other) AS domain_id FROM tied GROUP BY ALL)
SELECT * FROM members JOIN (
    SELECT domain_id, count(DISTINCT cluster_name) AS domain_clusters, count(DISTINCT datastore) AS domain_datastores,
           count(*) AS domain_vms
    FROM members JOIN uses USING (cluster_name) GROUP BY ALL
) USING (domain_id)
"""
