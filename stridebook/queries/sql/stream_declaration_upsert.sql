SELECT id AS employee_id, coalesce(latest.sport_declare, employees.sport_declare) AS sport_declare, declaration_id
FROM employees
LEFT JOIN ({{latest_declaration}}) AS latest ON latest.employee_id = employees.id
