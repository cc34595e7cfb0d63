SELECT CASE
           WHEN nb_activites_12m = 0 THEN '0 activité'
           WHEN nb_activites_12m <= 4 THEN '1-4 activités'
           WHEN nb_activites_12m <= 14 THEN '5-14 activités'
           WHEN nb_activites_12m <= 29 THEN '15-29 activités (éligibles BE)'
           ELSE '30+ activités'
       END AS tranche,
       count(*) AS nb_salaries
FROM ({{gold_benefits}})
GROUP BY tranche
