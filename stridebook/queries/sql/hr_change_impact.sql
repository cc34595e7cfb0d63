WITH paired AS (
    SELECT id AS employee_id,
           stored.id IS NULL AS is_new,
           coalesce(stored.eligible_prime, false) AS eligible_before,
           delivered.eligible_prime AS eligible_after,
           coalesce(montant_prime, 0)::DECIMAL(12, 2) AS prime_before,
           coalesce(CASE WHEN delivered.eligible_prime THEN
               round(delivered.salaire_brut * (SELECT taux_prime FROM ({{parts/parameters}})), 2)
           END, 0)::DECIMAL(12, 2) AS prime_after,
           stored.mode_deplacement IS DISTINCT FROM delivered.mode_deplacement AS modes_differ
    FROM ({{silver_employees}}) AS delivered
    LEFT JOIN ({{parts/staff_with_benefits}}) AS stored USING (id)
)
SELECT * EXCLUDE (modes_differ),
       (prime_after - prime_before)::DECIMAL(12, 2) AS ecart,
       ['none', 'gained', 'lost', 'kept'][1 + eligible_after::INT + 2 * eligible_before::INT] AS effect,
       CASE WHEN NOT is_new THEN modes_differ END AS mode_changed
FROM paired
