SELECT run_id,
       max(run_at) AS run_at,
       count(*) AS nb_regles,
       count(*) FILTER (resultat) AS nb_ok,
       count(*) FILTER (resultat IS NOT TRUE AND severite = 'BLOQUANT') AS nb_bloquants,
       nb_regles - nb_ok - nb_bloquants AS nb_warnings,
       CASE WHEN nb_ok = nb_regles THEN 'TOUT PASSÉ' WHEN nb_bloquants > 0 THEN 'BLOQUANT' ELSE 'AVERTISSEMENTS' END
           AS statut_global,
       nb_bloquants = 0 AS gate_open
FROM quality_results
GROUP BY run_id
