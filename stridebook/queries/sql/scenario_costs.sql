WITH readable AS (
    SELECT params_version, cle, change_id, regexp_replace(valeur, {{parts/padding}}, '', 'g') AS proposed
    FROM config_changes
    WHERE regexp_full_match(proposed, CASE WHEN cle IN ('taux_prime', 'seuil_marche_km', 'seuil_velo_km')
                                           THEN '[0-9]+(\.[0-9]+)?' ELSE '[0-9]+' END)
    QUALIFY change_id = max(change_id) OVER (PARTITION BY params_version, cle)
), scenarios AS (
    SELECT versions.params_version,
           coalesce((max(proposed) FILTER (cle = 'taux_prime'))::DECIMAL(20, 12), max(taux_prime)) AS rate,
           coalesce((max(proposed) FILTER (cle = 'seuil_marche_km'))::DOUBLE, max(seuil_marche_km)) AS walk_km,
           coalesce((max(proposed) FILTER (cle = 'seuil_velo_km'))::DOUBLE, max(seuil_velo_km)) AS cycle_km,
           coalesce((max(proposed) FILTER (cle = 'min_activites_be'))::INT, max(min_activites_be)) AS goal,
           coalesce((max(proposed) FILTER (cle = 'nb_jours_bienetre'))::INT, max(nb_jours_bienetre)) AS days_off,
           coalesce((max(proposed) FILTER (cle = 'fenetre_activites_j'))::INT, max(fenetre_activites_j)) AS period
    FROM (SELECT DISTINCT params_version FROM config_changes) AS versions
    LEFT JOIN readable USING (params_version)
    JOIN ({{parts/parameters}}) ON true
    GROUP BY versions.params_version
), counts AS (
    SELECT params_version, employee_id AS id, count(*) AS n
    FROM scenarios
    JOIN activities ON date_debut >= (SELECT max(date_debut) FROM activities) - to_days(period)
    GROUP BY params_version, employee_id
), people AS (
    SELECT *,
           distance_bureau_km <= CASE mode_deplacement
               WHEN 'marche_running' THEN walk_km WHEN 'velo_trottinette' THEN cycle_km END AS earns_bonus,
           id IS NOT NULL AND coalesce(n, 0) >= goal AS earns_days
    FROM scenarios
    LEFT JOIN employees ON true
    LEFT JOIN counts USING (params_version, id)
)
SELECT params_version,
       count(*) FILTER (earns_bonus) AS nb_eligible_prime,
       coalesce(sum(round(salaire_brut * rate, 2)) FILTER (earns_bonus), 0)::DECIMAL(22, 2) AS cout_primes,
       count(*) FILTER (earns_days) AS nb_eligible_be,
       nb_eligible_be * max(days_off) AS total_jours
FROM people
GROUP BY params_version
