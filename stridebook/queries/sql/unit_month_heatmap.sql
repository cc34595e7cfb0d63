SELECT bu,
       date_trunc('month', date_debut)::DATE AS mois,
       count(*) AS nb_activites,
       count(DISTINCT employee_id) AS nb_athletes,
       max(headcount) AS nb_salaries,
       nb_athletes / nb_salaries AS participation
FROM activities
JOIN (SELECT id, bu, count(*) OVER (PARTITION BY bu) AS headcount FROM employees) AS staff ON staff.id = employee_id
GROUP BY bu, mois
