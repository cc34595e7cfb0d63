SELECT employee_id, annee,
       count(*) AS nb_activites,
       greatest(max(goal) - count(*), 0)::INT AS nb_missing,
       max(date_debut) FILTER (place = goal) AS reached_at,
       max(id) FILTER (place = goal) AS reached_by
FROM (
    SELECT *,
           year(date_debut)::INT AS annee,
           row_number() OVER (PARTITION BY employee_id, year(date_debut) ORDER BY date_debut, id) AS place,
           (SELECT min_activites_be FROM ({{parts/parameters}})) AS goal
    FROM activities
    WHERE employee_id IN (SELECT id FROM employees)
)
GROUP BY employee_id, annee
