SELECT *,
       CASE WHEN nb_bad_distance + nb_orphans > 0 THEN 'BLOQUANT' WHEN nb_outside_2025 > 0 THEN 'WARNING' ELSE 'OK' END
           AS statut
FROM (
    SELECT created_at::DATE AS jour,
           count(*) AS nb_lignes,
           count(*) FILTER (distance_m <= 0) AS nb_bad_distance,
           count(*) FILTER (employee_id NOT IN (SELECT id FROM employees)) AS nb_orphans,
           count(*) FILTER ({{parts/outside_2025}}) AS nb_outside_2025
    FROM activities
    GROUP BY jour
)
