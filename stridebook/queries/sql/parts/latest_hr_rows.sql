SELECT employee_id, max(id) AS id
FROM ({{clean_ids}})
WHERE source_table = 'raw_rh' AND employee_id IS NOT NULL
GROUP BY employee_id
