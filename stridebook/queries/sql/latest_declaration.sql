SELECT employee_id, arg_max(sport, id) AS sport_declare, max(id) AS declaration_id, count(*) AS nb_declarations
FROM ({{clean_sports}})
JOIN ({{clean_ids}}) USING (id)
WHERE source_table = 'raw_sport' AND employee_id IS NOT NULL AND sport IS NOT NULL
GROUP BY employee_id
