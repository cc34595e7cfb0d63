SELECT id,
       CASE WHEN regexp_full_match(pay, {{parts/decimal_number}})
            THEN try_cast(round(try_cast(pay AS DECIMAL(38, 20)), 2) AS DECIMAL(12, 2)) END AS salaire_brut,
       CASE WHEN regexp_full_match(leave_days, '[+-]?[0-9]+') THEN try_cast(leave_days AS INT) END AS nb_jours_cp
FROM (
    SELECT id,
           regexp_replace(salaire_brut, {{parts/padding}}, '', 'g') AS pay,
           split_part(regexp_replace(nb_jours_cp, {{parts/padding}}, '', 'g'), '.', 1) AS leave_days
    FROM raw_rh
)
