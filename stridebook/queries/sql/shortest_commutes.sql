SELECT (row_number() OVER (ORDER BY distance_bureau_km, id))::INT AS rang,
       id AS employee_id, sport_declare, mode_deplacement,
       round(distance_bureau_km::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS km
FROM employees
WHERE eligible_prime AND distance_bureau_km IS NOT NULL
ORDER BY rang
LIMIT 5
