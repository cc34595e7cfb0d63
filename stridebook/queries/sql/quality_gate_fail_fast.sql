WITH suites (suite, rules) AS (
    SELECT unnest(['silver', 'bronze', 'all']), unnest([silver, bronze, silver || bronze])
    FROM (
        SELECT ['anomalie_declaration_marche', 'anomalie_declaration_velo', 'eligible_prime_coherence_etl',
                'mode_deplacement_enum', 'id_sans_decimal', 'salaire_plausible'] AS silver,
               ['distance_sport_positive', 'employee_id_fk', 'dates_fenetre_2025'] AS bronze
    )
), placed AS (
    SELECT *, min(rang) FILTER (severite = 'BLOQUANT' AND NOT resultat) OVER (PARTITION BY suite) AS stops_at
    FROM (SELECT suite, generate_subscripts(rules, 1)::INT AS rang, unnest(rules) AS regle FROM suites)
    JOIN ({{quality_rules_run}}) USING (regle)
)
SELECT suite, rang, regle,
       CASE WHEN rang > stops_at THEN 'SKIPPED' WHEN resultat THEN 'OK' ELSE severite END AS statut,
       CASE WHEN rang > stops_at THEN NULL ELSE nb_echecs END AS nb_echecs,
       stops_at IS NULL AS gate_open
FROM placed
