SELECT count(*) AS total_salaries,
       count(*) FILTER (eligible_prime) AS nb_prime,
       (100 * nb_prime // nullif(total_salaries, 0))::INT AS pct_prime,
       coalesce(sum(montant_prime), 0)::DECIMAL(22, 2) AS cout_primes,
       {{parts/mean_bonus}} AS prime_moyenne,
       (list_reduce([(sum(salaire_brut) * 100)::HUGEINT, count(salaire_brut)], {{parts/rounded_quotient}})::BIGINT
           * 0.01)::DECIMAL(12, 2) AS salaire_moyen,
       count(*) FILTER (eligible_jours_be) AS nb_be,
       (100 * nb_be // nullif(total_salaries, 0))::INT AS pct_be,
       coalesce(sum(nb_jours_bienetre), 0)::BIGINT AS total_jours,
       list_reduce([sum(nb_activites_12m) * 10, count(*)], {{parts/rounded_quotient}}) / 10 AS moy_activites,
       max(nb_activites_12m) AS max_activites,
       (SELECT count(*) FROM activities) AS nb_activites,
       (SELECT count(DISTINCT employee_id) FROM activities) AS nb_athletes,
       (SELECT count(DISTINCT sport_type) FROM activities) AS nb_sports,
       (SELECT p.params_version FROM ({{parts/parameters}}) AS p) AS params_version
FROM ({{parts/staff_with_benefits}})
