SELECT column_name, raw_value, count(*) AS nb, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM (
    SELECT 'mode_deplacement' AS column_name, mode_deplacement AS raw_value FROM raw_rh
    UNION ALL
    SELECT 'pratique_sport', pratique_sport FROM raw_sport
)
GROUP BY column_name, raw_value
