SELECT id AS employee_id,
       row_number() OVER (ORDER BY nom NULLS LAST, prenom NULLS LAST, id) AS rang,
       nom, prenom, bu, sport_declare,
       concat(prenom, ' ', nom, ' (', bu, ')') AS label
FROM employees
