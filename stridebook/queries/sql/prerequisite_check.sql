-- SQL cannot ask about a table that is not there: this holds for complete inputs before any benefits are published.
WITH counts (table_name, nb_lignes, min_rows) AS (
    SELECT 'raw_rh', count(*), 10 FROM raw_rh
    UNION ALL SELECT 'raw_sport', count(*), 0 FROM raw_sport
    UNION ALL SELECT 'activities', count(*), 100 FROM activities
    UNION ALL SELECT 'employees', count(*), 100 FROM employees
    UNION ALL SELECT 'config', count(*), 0 FROM config
    UNION ALL SELECT 'route_cache', count(*), 0 FROM route_cache
    UNION ALL SELECT 'flow_runs', count(*), 0 FROM flow_runs
    UNION ALL SELECT 'quality_results', count(*), 0 FROM quality_results
    UNION ALL SELECT 'benefits', NULL, 0
)
SELECT table_name,
       nb_lignes IS NOT NULL AS present,
       CASE WHEN nb_lignes IS NOT NULL THEN 0 END AS nb_missing_columns,
       nb_lignes,
       min_rows::BIGINT AS min_rows,
       coalesce(nb_lignes >= min_rows, false) AS ready
FROM counts
