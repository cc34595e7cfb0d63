SELECT employee_id, sport_declare, id IS NOT NULL AS in_hr, nom, prenom,
       employee_id IN (SELECT employee_id FROM activities) AS has_activity
FROM ({{latest_declaration}})
LEFT JOIN ({{parts/latest_hr_rows}}) USING (employee_id)
LEFT JOIN raw_rh USING (id)
