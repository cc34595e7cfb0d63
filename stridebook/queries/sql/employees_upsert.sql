WITH delivered AS ({{silver_employees}})
SELECT *,
       TIMESTAMP '2026-01-05 09:00:00' AS updated_at,
       CASE WHEN id IN (SELECT id FROM employees) THEN 'updated' ELSE 'inserted' END AS change_kind
FROM delivered
UNION ALL
SELECT *, 'kept' FROM employees WHERE id NOT IN (SELECT id FROM delivered)
