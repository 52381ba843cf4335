"""DuckDB SQL equivalent of the query in `catalog`."""

from rackledger.plans.reports_sql import SUSTAINABILITY_MAPPING

CATALOG_VIEW_DEPLOYMENT = f"""
SELECT stage, lower(rtrim(client, ' ')) AS client, lower(rtrim(client_cluster, ' ')) AS client_cluster,
       count(*) AS view_rows, count(DISTINCT reading_id) AS readings, coalesce(sum(energy_wh), 0)::BIGINT AS energy_wh
FROM ({SUSTAINABILITY_MAPPING}), (VALUES ('initial'), ('appended')) stages(stage)
WHERE stage = 'appended' OR received_at < DATE '2024-01-01' GROUP BY 1, 2, 3
"""
