SELECT sport_declare,
       count(*) AS nb_salaries,
       count(*) FILTER (nb_activites_12m > 0) AS nb_actifs,
       count(*) FILTER (eligible_jours_be) AS nb_eligible_be,
       sum(nb_jours_bienetre)::BIGINT AS total_jours_be,
       avg(nb_activites_12m) AS moy_activites
FROM ({{parts/staff_with_benefits}})
WHERE sport_declare IS NOT NULL
GROUP BY sport_declare
