SELECT id AS employee_id,
       montant_prime AS prime_before,
       coalesce(CASE WHEN eligible_prime THEN round(salaire_brut * 0.07, 2) END, 0)::DECIMAL(12, 2) AS prime_after,
       (prime_after - montant_prime)::DECIMAL(12, 2) AS ecart,
       nb_jours_bienetre,
       params_version AS version_before,
       'v2.0_taux7pct' AS version_after
FROM ({{parts/staff_with_benefits}})
