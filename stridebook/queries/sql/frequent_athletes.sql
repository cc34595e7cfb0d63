SELECT employee_id, count(*) AS nb_activites, count(*) OVER () AS nb_frequent
FROM activities
WHERE year(date_debut) = 2025
GROUP BY employee_id
HAVING count(*) > 15
