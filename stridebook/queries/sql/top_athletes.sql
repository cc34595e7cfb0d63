SELECT (row_number() OVER (ORDER BY count(*) DESC, employee_id))::INT AS rang, employee_id, count(*) AS nb_activites
FROM activities
GROUP BY employee_id
ORDER BY rang
LIMIT 15
