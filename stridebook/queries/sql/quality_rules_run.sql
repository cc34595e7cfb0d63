WITH judged AS ({{parts/judged_staff}}),
counts (regle, table_cible, severite, nb_total, nb_echecs) AS (
    SELECT 'anomalie_declaration_marche', 'employees', 'WARNING', count(distance_bureau_km),
           count(*) FILTER (walks_too_far)
    FROM judged WHERE mode_deplacement = 'marche_running'
    UNION ALL
    SELECT 'anomalie_declaration_velo', 'employees', 'WARNING', count(distance_bureau_km),
           count(*) FILTER (cycles_too_far)
    FROM judged WHERE mode_deplacement = 'velo_trottinette'
    UNION ALL
    SELECT 'eligible_prime_coherence_etl', 'employees', 'BLOQUANT', count(*), count(*) FILTER (wrongly_eligible)
    FROM judged WHERE eligible_prime
    UNION ALL
    SELECT 'mode_deplacement_enum', 'employees', 'BLOQUANT', count(mode_deplacement), count(*)
           FILTER (mode_deplacement NOT IN ('marche_running', 'velo_trottinette', 'transports_commun', 'vehicule'))
    FROM employees
    UNION ALL
    SELECT 'id_sans_decimal', 'employees', 'BLOQUANT', count(*), count(*) FILTER (id LIKE '%.%') FROM employees
    UNION ALL
    SELECT 'salaire_plausible', 'employees', 'WARNING', count(salaire_brut),
           count(*) FILTER (salaire_brut <= 0 OR salaire_brut > 500000)
    FROM employees
    UNION ALL
    SELECT 'distance_sport_positive', 'activities', 'BLOQUANT', count(distance_m), count(*) FILTER (distance_m <= 0)
    FROM activities
    UNION ALL
    SELECT 'employee_id_fk', 'activities', 'BLOQUANT', count(DISTINCT employee_id),
           count(DISTINCT employee_id) FILTER (employee_id NOT IN (SELECT id FROM employees))
    FROM activities
    UNION ALL
    SELECT 'dates_fenetre_2025', 'activities', 'WARNING', count(*), count(*) FILTER ({{parts/outside_2025}})
    FROM activities
)
SELECT *, nb_echecs = 0 AS resultat FROM counts
