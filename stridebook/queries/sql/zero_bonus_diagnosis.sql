SELECT mode_deplacement,
       employees.eligible_prime,
       count(*) AS nb,
       count(*) - count(salaire_brut) AS null_salaire,
       (list_reduce([(sum(salaire_brut) * 100)::HUGEINT, count(salaire_brut)], {{parts/rounded_quotient}})::BIGINT
           * 0.01)::DECIMAL(12, 2) AS avg_salaire,
       min(salaire_brut) AS min_salaire,
       max(salaire_brut) AS max_salaire,
       {{parts/mean_commute_km}} AS dist_moy,
       count(*) FILTER (montant_prime > 0) AS nb_avec_prime,
       sum(montant_prime)::DECIMAL(22, 2) AS total_primes
FROM employees
JOIN ({{gold_benefits}}) AS gold ON gold.employee_id = employees.id
GROUP BY mode_deplacement, employees.eligible_prime
