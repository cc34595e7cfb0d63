WITH cells AS (
    SELECT id, field, regexp_replace(cell, {{parts/padding}}, '', 'g') AS cell
    FROM (
        SELECT id, 'birth' AS field, date_naissance AS cell FROM raw_rh
        UNION ALL
        SELECT id, 'hire', date_embauche FROM raw_rh
    )
), dates AS (
    SELECT id, field, lower(cell) NOT IN ('', 'nan', 'none', 'nat') AS filled,
           CASE
               WHEN regexp_full_match(cell, {{parts/decimal_number}}) THEN
                   CASE WHEN try_cast(cell AS DOUBLE) > 1000 AND try_cast(cell AS DOUBLE) < 100000
                        THEN DATE '1899-12-30' + try_cast(floor(try_cast(cell AS DOUBLE)) AS INT) END
               WHEN regexp_full_match(cell, '\d{4}-\d\d?-\d\d?( \d\d?:\d\d?:\d\d?)?|\d\d?/\d\d?/\d{4}') THEN
                   coalesce(try(strptime(cell, '%Y-%m-%d %H:%M:%S')), try(strptime(cell, '%Y-%m-%d')),
                            try(strptime(cell, '%d/%m/%Y')), try(strptime(cell, '%m/%d/%Y')))::DATE
           END AS parsed
    FROM cells
)
SELECT id,
       max(parsed) FILTER (field = 'birth') AS date_naissance,
       max(parsed) FILTER (field = 'hire') AS date_embauche,
       (count(*) FILTER (filled AND parsed IS NULL))::INT AS nb_unreadable
FROM dates
GROUP BY id
