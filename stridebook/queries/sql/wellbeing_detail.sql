SELECT id AS id_salarie, nom, prenom, bu, sport_declare, nb_activites_12m, eligible_jours_be,
       nb_jours_bienetre AS nb_jours_be,
       CASE
           WHEN nb_activites_12m <= 4 THEN 'Peu actif (0-4)'
           WHEN nb_activites_12m <= 14 THEN 'Occasionnel (5-14)'
           WHEN nb_activites_12m <= 24 THEN 'Actif (15-24) — éligible BE'
           ELSE 'Très actif (25+)'
       END AS tranche_activite,
       CASE
           WHEN nb_activites_12m = 0 THEN '0 — Aucune activité'
           WHEN nb_activites_12m <= 4 THEN '1-4 — Peu actif'
           WHEN nb_activites_12m <= 14 THEN '5-14 — Occasionnel'
           WHEN nb_activites_12m <= 29 THEN '15-29 — Actif (éligible BE)'
           ELSE '30+ — Très actif'
       END AS tranche_fine,
       nb_activites_12m >= 15 AS depasse_seuil_15,
       params_version
FROM ({{parts/staff_with_benefits}})
ORDER BY nb_activites_12m DESC
