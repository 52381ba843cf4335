"""DuckDB SQL reference query for the name suggestions in `identity`, using an all-pairs comparison."""

from rackledger.estate.entities_sql import ASSETS, READINGS

# DuckDB's levenshtein counts bytes, so it is only a prefilter; the one-edit check itself compares code points.
UNMATCHED_RESOURCE_SUGGESTIONS = f"""
WITH {ASSETS}, {READINGS},
known AS (SELECT DISTINCT resource_name AS k FROM items WHERE resource_name <> ''),
unmatched AS (
    SELECT resource_name AS u, count(*) AS readings FROM readings
    WHERE resource_name <> '' AND resource_name NOT IN (FROM known) GROUP BY ALL
),
near AS MATERIALIZED (
    SELECT u, k, k = rtrim(string_split(u, '.')[1], ' ') AS is_domain FROM unmatched, known
    WHERE k = rtrim(string_split(u, '.')[1], ' ') OR levenshtein(u, k) <= 4
),
suggested AS (
    FROM near
    WHERE is_domain OR list_bool_or([
        u[:i] = k[:i] AND (u[i + 2:] = k[i + 2:] OR u[i + 2:] = k[i + 1:] OR u[i + 1:] = k[i + 2:])
        FOR i IN range(length(u) + 1)])
)
SELECT u AS resource_name, k AS suggested_name,
       CASE WHEN is_domain THEN 'domain' WHEN NOT is_domain THEN 'one_edit' END AS reason, readings
FROM unmatched LEFT JOIN suggested USING (u)
"""
