WITH judged AS ({{parts/judged_staff}})
SELECT 'distance_sport_positive' AS regle, id::VARCHAR AS row_id, employee_id, sport_type AS category,
       distance_m AS measure, date_debut
FROM activities WHERE distance_m <= 0
UNION ALL
SELECT 'dates_fenetre_2025', id::VARCHAR, employee_id, sport_type, distance_m, date_debut
FROM activities WHERE {{parts/outside_2025}}
UNION ALL
SELECT 'anomalie_declaration_marche', id, id, mode_deplacement, distance_bureau_km, NULL FROM judged WHERE walks_too_far
UNION ALL
SELECT 'anomalie_declaration_velo', id, id, mode_deplacement, distance_bureau_km, NULL FROM judged WHERE cycles_too_far
UNION ALL
SELECT 'eligible_prime_coherence', id, id, mode_deplacement, distance_bureau_km, NULL FROM judged WHERE wrongly_eligible
UNION ALL
SELECT 'prime_coherence_gold', id, id, mode_deplacement, montant_prime::DOUBLE, NULL
FROM ({{parts/staff_with_benefits}}) WHERE eligible_prime AND montant_prime <= 0
