WITH cells (table_name, column_name, cell, lost) AS (
    SELECT 'raw_rh',
           unnest(['id_salarie', 'nom', 'prenom', 'bu', 'type_contrat', 'adresse_domicile',
                   'date_naissance', 'date_embauche', 'salaire_brut', 'nb_jours_cp', 'mode_deplacement']),
           unnest([id_salarie, nom, prenom, bu, type_contrat, adresse_domicile, raw_rh.date_naissance,
                   raw_rh.date_embauche, raw_rh.salaire_brut, raw_rh.nb_jours_cp, raw_rh.mode_deplacement]),
           unnest([false, false, false, false, false, false, dates.date_naissance IS NULL, dates.date_embauche IS NULL,
                   amounts.salaire_brut IS NULL, amounts.nb_jours_cp IS NULL, modes.mode_deplacement IS NULL])
    FROM raw_rh
    JOIN ({{clean_dates}}) AS dates USING (id)
    JOIN ({{clean_amounts}}) AS amounts USING (id)
    JOIN ({{clean_modes}}) AS modes USING (id)
    UNION ALL
    SELECT 'raw_sport', unnest(['id_salarie', 'pratique_sport']), unnest([id_salarie, pratique_sport]), false
    FROM raw_sport
), judged AS (
    SELECT *,
           lower(regexp_replace(cell, {{parts/padding}}, '', 'g')) AS word,
           word IN ('', 'nan', 'none') OR (word = 'nat' AND column_name LIKE 'date%') AS blank
    FROM cells
), raw_columns AS (
    SELECT table_name, column_name
    FROM information_schema.columns
    WHERE table_name IN ('raw_rh', 'raw_sport') AND column_name NOT IN ('id', 'inserted_at', 'source_file')
)
SELECT table_name, column_name,
       count(lost) AS nb_rows,
       count(lost) - count(cell) AS nb_null,
       count(*) FILTER (blank) AS nb_blank,
       count(*) FILTER (NOT blank AND lost) AS nb_unreadable,
       count(*) FILTER (NOT blank AND NOT lost) AS nb_usable
FROM raw_columns
LEFT JOIN judged USING (table_name, column_name)
GROUP BY table_name, column_name
