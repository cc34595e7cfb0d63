SELECT employees.*,
       mode_deplacement = 'marche_running' AND distance_bureau_km > seuil_marche_km AS walks_too_far,
       mode_deplacement = 'velo_trottinette' AND distance_bureau_km > seuil_velo_km AS cycles_too_far,
       eligible_prime AND (walks_too_far OR cycles_too_far OR mode_deplacement IN ('transports_commun', 'vehicule'))
           AS wrongly_eligible
FROM employees
JOIN ({{parts/parameters}}) ON true
