WITH earlier AS (
    WITH staff AS (FROM employees),
         sessions AS (FROM activities WHERE created_at IS NULL OR created_at < TIMESTAMP '2025-12-01')
    {{parts/benefits}}
)
SELECT employee_id,
       earlier.nb_activites_12m AS nb_before,
       later.nb_activites_12m AS nb_after,
       earlier.nb_jours_bienetre AS jours_before,
       later.nb_jours_bienetre AS jours_after,
       CASE
           WHEN later.eligible_jours_be > earlier.eligible_jours_be THEN 'gained'
           WHEN later.eligible_jours_be < earlier.eligible_jours_be THEN 'lost'
           ELSE 'same'
       END AS effect
FROM earlier
JOIN ({{gold_benefits}}) AS later USING (employee_id)
WHERE earlier.nb_activites_12m <> later.nb_activites_12m
