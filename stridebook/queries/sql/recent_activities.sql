SELECT rang, recent.id AS activity_id, employee_id, nom, prenom, sport_type,
       CASE WHEN distance_m <> 0 THEN round(distance_m::VARCHAR::DECIMAL(28, 9) * 0.001, 1) || ' km' ELSE '—' END
           AS distance_text,
       CASE
           WHEN coalesce(duree_s, 0) = 0 THEN '—'
           WHEN duree_s < 3600 THEN floor(duree_s / 60)::INT || 'min'
           ELSE printf('%dh%02d', duree_s // 3600, duree_s // 60 % 60)
       END AS duration_text,
       commentaire, source, created_at
FROM (
    SELECT *, (row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC))::INT AS rang
    FROM activities
    QUALIFY rang <= 10
) AS recent
LEFT JOIN employees ON employees.id = employee_id
