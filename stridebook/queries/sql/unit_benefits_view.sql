SELECT bu,
       count(*) AS nb_salaries,
       count(*) FILTER (gold.eligible_prime) AS nb_eligible_prime,
       sum(montant_prime)::DECIMAL(22, 2) AS total_primes,
       count(*) FILTER (eligible_jours_be) AS nb_eligible_be
FROM ({{employees_upsert}}) AS merged
LEFT JOIN ({{gold_benefits}}) AS gold ON gold.employee_id = merged.id
GROUP BY bu
