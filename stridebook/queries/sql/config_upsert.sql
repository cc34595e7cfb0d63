WITH latest AS (SELECT cle, arg_max(valeur, change_id) AS valeur FROM config_changes GROUP BY cle)
SELECT cle,
       coalesce(latest.valeur, config.valeur) AS valeur,
       description,
       config.valeur AS valeur_before,
       CASE WHEN latest.cle IS NULL THEN 'kept' WHEN config.cle IS NULL THEN 'inserted' ELSE 'updated' END
           AS change_kind
FROM config
FULL JOIN latest USING (cle)
