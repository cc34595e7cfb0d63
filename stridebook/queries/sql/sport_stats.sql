SELECT sport_type,
       count(*) AS nb_activites,
       count(DISTINCT employee_id) AS nb_athletes,
       {{parts/mean_distance_km}} AS distance_moy_km,
       {{parts/mean_duration_min}} AS duree_moy_min
FROM activities
WHERE distance_m IS NOT NULL
GROUP BY sport_type
ORDER BY nb_activites DESC
