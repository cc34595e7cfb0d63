SELECT flow_name,
       date_trunc('month', debut)::DATE AS mois,
       count(*) AS nb_runs,
       count(*) FILTER (statut = 'SUCCESS') AS nb_success,
       count(*) FILTER (statut = 'FAILED') AS nb_failed,
       count(*) FILTER (statut = 'RUNNING') AS nb_running,
       nb_failed / nullif(nb_success + nb_failed, 0) AS failure_rate,
       avg(duree_ms) FILTER (statut = 'SUCCESS') AS duree_moy_ms,
       max(duree_ms) FILTER (statut = 'SUCCESS') AS duree_max_ms,
       coalesce(sum(nb_lignes) FILTER (statut = 'SUCCESS'), 0)::BIGINT AS total_lignes
FROM flow_runs
GROUP BY flow_name, mois
