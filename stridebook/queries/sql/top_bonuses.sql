SELECT (row_number() OVER (ORDER BY montant_prime DESC, id))::INT AS rang,
       id AS employee_id, nom, prenom, bu, mode_deplacement,
       round(distance_bureau_km::VARCHAR::DECIMAL(38, 18), 1)::DOUBLE AS km,
       montant_prime
FROM ({{parts/staff_with_benefits}})
WHERE eligible_prime
ORDER BY rang
LIMIT 10
