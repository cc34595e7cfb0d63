SELECT flow_name, id, debut, nb_lignes,
       coalesce(len(json_keys(details)), 0)::INT AS nb_keys,
       CASE WHEN json_type(details, 'declared_athletes') LIKE '%BIGINT'
            THEN try_cast(details ->> 'declared_athletes' AS BIGINT) END AS declared_athletes,
       CASE WHEN json_type(details, 'nb_eligible_prime') LIKE '%BIGINT'
            THEN try_cast(details ->> 'nb_eligible_prime' AS BIGINT) END AS nb_eligible_prime,
       CASE WHEN json_type(details, 'cout_total_primes') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(details ->> 'cout_total_primes' AS DOUBLE) END AS cout_total_primes,
       CASE WHEN json_type(details, 'params_version') = 'VARCHAR' THEN details ->> 'params_version' END
           AS params_version,
       CASE WHEN json_type(details, 'since_minutes') LIKE '%BIGINT'
            THEN try_cast(details ->> 'since_minutes' AS INT) END AS since_minutes
FROM ({{parts/runs_with_details}})
WHERE statut = 'SUCCESS'
QUALIFY id = max(id) OVER (PARTITION BY flow_name)
