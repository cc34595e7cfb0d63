-- The benefits of the people in "staff", going by the activities in "sessions".
SELECT staff.id AS employee_id,
       coalesce(CASE WHEN eligible_prime THEN round(salaire_brut * p.taux_prime, 2) END, 0)::DECIMAL(12, 2)
           AS montant_prime,
       coalesce(eligible_prime, false) AS eligible_prime,
       coalesce(counted.n, 0) >= p.min_activites_be AS eligible_jours_be,
       coalesce(counted.n, 0) AS nb_activites_12m,
       CASE WHEN coalesce(counted.n, 0) >= p.min_activites_be THEN p.nb_jours_bienetre ELSE 0 END AS nb_jours_bienetre,
       DATE '2026-01-05' AS date_calcul,
       p.params_version
FROM staff
JOIN ({{parts/parameters}}) AS p ON true
LEFT JOIN (
    SELECT employee_id, count(*) AS n
    FROM sessions
    WHERE date_debut >= (SELECT max(date_debut) FROM sessions)
                        - to_days((SELECT fenetre_activites_j FROM ({{parts/parameters}})))
    GROUP BY employee_id
) AS counted ON counted.employee_id = staff.id
