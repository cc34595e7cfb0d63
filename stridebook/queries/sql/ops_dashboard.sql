WITH recent AS (FROM quality_results WHERE run_at >= TIMESTAMP '2026-01-05 06:00:00')
SELECT (SELECT count(*) FROM activities) AS nb_activites,
       (SELECT count(DISTINCT employee_id) FROM activities) AS nb_athletes,
       count(*) AS nb_salaries,
       count(*) FILTER (eligible_prime) AS nb_eligible_prime,
       coalesce(sum(montant_prime), 0)::DECIMAL(22, 2) AS cout_primes,
       count(*) FILTER (eligible_jours_be) AS nb_eligible_be,
       (SELECT count(*) FROM recent) AS nb_regles,
       (SELECT count(*) FROM recent WHERE resultat) AS nb_regles_ok
FROM ({{gold_benefits}})
