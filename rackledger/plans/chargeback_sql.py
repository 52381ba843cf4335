"""DuckDB SQL equivalent of the query in `chargeback`."""

from rackledger.estate.entities_sql import VM_ROWS

CUSTOMER_CHARGEBACK_MONTHLY = f"""
WITH {VM_ROWS},
periods AS (
    SELECT *, lead(exported_at) OVER (PARTITION BY object_id ORDER BY exported_at, record_id) AS next_at
    FROM (SELECT DISTINCT * FROM vm_rows WHERE object_id IS NOT NULL)
),
billing AS (
    SELECT lower(rtrim(cluster_name, ' ')) AS cluster_name,
           first(lower(rtrim(billing_function, ' ')) ORDER BY record_id DESC) AS billing_function
    FROM cluster_info GROUP BY 1
),
held AS (
    SELECT *, (epoch_us(least(next_at, month_start + INTERVAL 1 MONTH))
               - epoch_us(greatest(exported_at, month_start::TIMESTAMP))) / 3.6e9 AS hours,
           if(power_state = 'poweredon', hours, 0) AS running_hours
    FROM periods LEFT JOIN billing USING (cluster_name),
         (VALUES (DATE '2023-12-01'), (DATE '2024-01-01')) m(month_start)
),
charged AS (
    SELECT tag_customer, billing_function, month_start, count(DISTINCT object_id) AS machines,
           sum(running_hours * greatest(cpus, 0)) AS cpu_hours,
           sum(running_hours * greatest(vm_memory_mb, 0)) / 1024 AS memory_gb_hours,
           sum(hours * greatest(vm_provisioned_mb, 0)) / 1024 AS storage_gb_hours,
           cpu_hours + memory_gb_hours / 4 + storage_gb_hours / 100 AS cost
    FROM held WHERE hours > 0 GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (cost), cost / nullif(sum(cost) OVER (PARTITION BY month_start), 0) AS cost_share FROM charged
"""
