SELECT regle,
       date_trunc('month', run_at)::DATE AS mois,
       count(*) AS nb_checks,
       count(*) FILTER (resultat IS NOT TRUE) AS nb_failed,
       nb_failed / nb_checks AS failure_rate,
       count(*) FILTER (resultat IS NOT TRUE AND passed_before) AS nb_relapses
FROM (
    SELECT *, lag(resultat) OVER (PARTITION BY regle ORDER BY run_at, id) AS passed_before
    FROM quality_results
    WHERE regle IS NOT NULL AND run_at IS NOT NULL
)
GROUP BY regle, mois
