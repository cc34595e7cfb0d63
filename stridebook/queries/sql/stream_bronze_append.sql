SELECT date_trunc('month', date_debut)::DATE AS mois,
       count(*) AS nb_lignes,
       count(DISTINCT employee_id) AS nb_athletes,
       min(id) AS min_id,
       max(id) AS max_id,
       max(created_at) AS last_created_at
FROM activities
GROUP BY mois
