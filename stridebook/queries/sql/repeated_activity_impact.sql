WITH p AS ({{parts/parameters}})
SELECT employee_id, nb_rows, nb_sessions,
       nb_rows >= min_activites_be AS eligible_as_logged,
       nb_sessions >= min_activites_be AS eligible_without_repeats,
       CASE WHEN eligible_as_logged AND NOT eligible_without_repeats THEN nb_jours_bienetre ELSE 0 END AS jours_at_stake
FROM (
    SELECT employee_id, count(*) AS nb_rows, count(DISTINCT (date_debut, sport_type)) AS nb_sessions
    FROM activities
    WHERE employee_id IN (SELECT id FROM employees)
      AND date_debut >= (SELECT max(date_debut) FROM activities) - to_days((SELECT fenetre_activites_j FROM p))
    GROUP BY employee_id
)
JOIN p ON nb_rows > nb_sessions
