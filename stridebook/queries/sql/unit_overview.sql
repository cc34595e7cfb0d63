SELECT bu,
       count(*) AS nb_salaries,
       count(*) FILTER (eligible_prime) AS nb_eligible_prime,
       sum(montant_prime)::DECIMAL(22, 2) AS cout_prime_euros,
       count(*) FILTER (eligible_jours_be) AS nb_eligible_be,
       sum(nb_jours_bienetre)::BIGINT AS total_jours_be,
       {{parts/mean_bonus}} AS prime_moy_euros,
       max(params_version) AS params_version,
       max(date_calcul) AS date_calcul
FROM ({{parts/staff_with_benefits}})
GROUP BY bu
ORDER BY cout_prime_euros DESC
