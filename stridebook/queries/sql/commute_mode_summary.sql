SELECT grouping(mode_deplacement) = 1 AS is_total,
       mode_deplacement,
       count(*) AS nb,
       count(*) FILTER (eligible_prime) AS nb_eligibles,
       count(sport_declare) AS nb_with_sport,
       count(distance_bureau_km) AS nb_with_distance,
       count(distance_bureau_km) FILTER (eligible_prime) AS nb_eligibles_with_distance,
       {{parts/mean_commute_km}} AS dist_moy,
       round(min(distance_bureau_km)::VARCHAR::DECIMAL(38, 18), 1)::DOUBLE AS dist_min,
       round(max(distance_bureau_km)::VARCHAR::DECIMAL(38, 18), 1)::DOUBLE AS dist_max
FROM employees
GROUP BY ROLLUP (mode_deplacement)
