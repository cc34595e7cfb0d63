WITH months AS (
    SELECT *, unnest(generate_series(
        (SELECT date_trunc('month', min(date_debut)) FROM activities),
        (SELECT date_trunc('month', max(date_debut)) FROM activities),
        INTERVAL 1 MONTH
    ))::DATE AS mois
    FROM ({{parts/parameters}})
), counts AS (
    SELECT mois, employee_id AS id, count(*) AS n
    FROM months
    JOIN activities ON date_debut >= mois + INTERVAL 1 MONTH - to_days(fenetre_activites_j)
                   AND date_debut < mois + INTERVAL 1 MONTH
    GROUP BY mois, employee_id
)
SELECT bu, mois,
       count(n) AS nb_actifs,
       count(*) FILTER (coalesce(n, 0) >= min_activites_be) AS nb_eligible_be,
       nb_eligible_be * max(nb_jours_bienetre) AS total_jours_be
FROM months
JOIN employees ON true
LEFT JOIN counts USING (mois, id)
GROUP BY bu, mois
