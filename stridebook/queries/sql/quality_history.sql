SELECT id, run_id, run_at AS date_run, suite_name AS suite, regle, table_cible, colonne, severite,
       resultat AS resultat_ok,
       CASE WHEN resultat THEN 'OK' WHEN severite = 'BLOQUANT' THEN 'BLOQUANT' ELSE 'WARNING' END AS statut,
       detail,
       run_at = max(run_at) OVER () AS dernier_run
FROM quality_results
ORDER BY run_at DESC NULLS FIRST, severite DESC NULLS FIRST
