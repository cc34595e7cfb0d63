SELECT id AS employee_id, mode_deplacement, distance_bureau_km,
       eligible_prime IS TRUE AS eligible_stored,
       (mode_deplacement = 'marche_running' AND distance_bureau_km <= seuil_marche_km
           OR mode_deplacement = 'velo_trottinette' AND distance_bureau_km <= seuil_velo_km) IS TRUE
           AS eligible_by_rules,
       (coalesce(round(salaire_brut * taux_prime, 2), 0) * CASE WHEN eligible_prime THEN -1 ELSE 1 END)::DECIMAL(12, 2)
           AS ecart
FROM employees
JOIN ({{parts/parameters}}) ON true
WHERE eligible_stored <> eligible_by_rules
