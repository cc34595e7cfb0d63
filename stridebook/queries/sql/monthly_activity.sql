SELECT employee_id AS id_salarie, nom, prenom, bu, sport_type AS sport,
       mois, year(mois)::INT AS annee, month(mois)::INT AS num_mois, strftime(mois, '%b %Y') AS label_mois,
       count(*) AS nb_activites,
       {{parts/mean_distance_km}} AS distance_moy_km,
       {{parts/mean_duration_min}} AS duree_moy_min,
       round(sum(distance_m::VARCHAR::DECIMAL(28, 6) * 0.001), 2)::DOUBLE AS distance_tot_km,
       source
FROM (SELECT *, date_trunc('month', date_debut)::DATE AS mois FROM activities)
LEFT JOIN employees ON employees.id = employee_id
GROUP BY employee_id, nom, prenom, bu, sport_type, mois, source
ORDER BY mois, sport
