SELECT employees.* EXCLUDE (eligible_prime), gold.* EXCLUDE (employee_id)
FROM employees
JOIN ({{gold_benefits}}) AS gold ON gold.employee_id = employees.id
