SELECT id AS activity_id, employee_id, date_debut, busy_until,
       (epoch_us(least(date_fin, busy_until)) - epoch_us(date_debut)) // 1000000 AS overlap_s,
       date_fin <= busy_until AS contained
FROM (
    SELECT *, max(date_fin) OVER (
        PARTITION BY employee_id ORDER BY date_debut, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS busy_until
    FROM activities
    WHERE date_fin > date_debut
)
WHERE date_debut < busy_until
