SELECT max(run_at) AS date_run,
       count(DISTINCT regle) AS nb_regles,
       count(*) FILTER (resultat) AS nb_ok,
       nb_ok / nullif(nb_regles, 0) AS share_ok,
       count(*) FILTER (severite = 'BLOQUANT' AND NOT resultat) AS nb_bloquants_ko
FROM quality_results
WHERE run_at = (SELECT max(run_at) FROM quality_results)
