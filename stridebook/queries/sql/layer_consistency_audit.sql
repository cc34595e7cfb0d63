WITH latest AS (FROM quality_results WHERE run_at = (SELECT max(run_at) FROM quality_results))
SELECT 'bulk_outside_2025' AS check_name, count(*) AS measured, count(*) = 0 AS passed
FROM activities WHERE source = 'generator' AND {{parts/outside_2025}}
UNION ALL
SELECT 'cache_forbidden_mode', count(*), count(*) = 0
FROM route_cache WHERE mode_transport NOT IN ('walking', 'bicycling')
UNION ALL
SELECT 'needless_distance', count(*), count(*) = 0
FROM employees WHERE mode_deplacement IN ('transports_commun', 'vehicule') AND distance_bureau_km IS NOT NULL
UNION ALL
SELECT 'eligible_without_bonus', count(*), count(*) = 0
FROM ({{gold_benefits}}) WHERE eligible_prime AND montant_prime <= 0
UNION ALL
SELECT 'last_run_blocking', count(*), count(*) = 0 FROM latest WHERE severite = 'BLOQUANT' AND NOT resultat
UNION ALL
SELECT 'last_run_rules', count(*), count(*) >= 9 FROM latest
UNION ALL
SELECT 'flows_logged', count(DISTINCT flow_name), count(DISTINCT flow_name) >= 3 FROM flow_runs
UNION ALL
SELECT 'bulk_activities', count(*), count(*) >= 1000 FROM activities WHERE source = 'generator'
