WITH polls AS (
    SELECT debut,
           debut - to_minutes(CASE WHEN json_type(details, 'since_minutes') LIKE '%BIGINT'
                                   THEN try_cast(details ->> 'since_minutes' AS BIGINT) ELSE 5 END) AS since
    FROM ({{parts/runs_with_details}})
    WHERE flow_name = 'notify_poll' AND statut = 'SUCCESS' AND (details -> 'dry_run')::VARCHAR IS DISTINCT FROM 'true'
)
SELECT id AS activity_id,
       created_at,
       count(debut) AS nb_polls,
       CASE nb_polls WHEN 0 THEN 'missed' WHEN 1 THEN 'once' ELSE 'repeated' END AS outcome
FROM (FROM activities WHERE source = 'manual')
LEFT JOIN polls ON created_at BETWEEN since AND debut
GROUP BY id, created_at
