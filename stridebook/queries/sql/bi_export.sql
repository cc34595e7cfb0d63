SELECT 'vue_globale' AS dataset, count(*) AS nb_lignes FROM (SELECT DISTINCT bu FROM employees)
UNION ALL SELECT 'primes_sportives', count(*) FROM employees
UNION ALL SELECT 'journees_bienetre', count(*) FROM employees
UNION ALL SELECT 'activites_sportives', count(*) FROM ({{monthly_activity}})
UNION ALL SELECT 'anomalies_qualite', count(*) FROM quality_results
UNION ALL SELECT 'config_params', count(*) FROM config
UNION ALL SELECT 'run_logs', least(count(*), 200) FROM flow_runs
