WITH bodies AS (
    SELECT DISTINCT request_id, received_at,
           CASE WHEN json_type(try_cast(body_json AS JSON)) = 'OBJECT' THEN body_json END AS body
    FROM submissions
), fields AS (
    SELECT *,
           nullif(regexp_replace(body ->> 'employee_id', {{parts/padding}}, '', 'g'), '') AS person,
           nullif(regexp_replace(body ->> 'sport_type', {{parts/padding}}, '', 'g'), '') AS sport,
           regexp_replace(nullif(body ->> 'duree_min', ''), {{parts/padding}}, '', 'g') AS minutes_text,
           regexp_replace(nullif(body ->> 'distance_km', ''), {{parts/padding}}, '', 'g') AS km_text
    FROM bodies
), numbers AS (
    SELECT *,
           CASE WHEN regexp_full_match(minutes_text, {{parts/decimal_number}})
                THEN try_cast(minutes_text AS DECIMAL(30, 15)) END AS duration,
           CASE WHEN regexp_full_match(km_text, {{parts/decimal_number}})
                THEN try_cast(km_text AS DECIMAL(30, 15)) END AS km
    FROM fields
), judged AS (
    SELECT *,
           try_cast(trunc(duration) * 60 AS INT) AS duree_s,
           CASE
               WHEN person IS NULL OR sport IS NULL OR minutes_text IS NULL
                    OR (duration = 0 AND json_type(body, 'duree_min') <> 'VARCHAR') THEN 'missing_field'
               WHEN duree_s IS NULL OR (km_text IS NOT NULL AND km IS NULL) THEN 'invalid_number'
           END AS reject_reason
    FROM numbers
)
SELECT request_id, reject_reason, person AS employee_id, sport AS sport_type, received_at AS date_debut,
       received_at + to_seconds(duree_s) AS date_fin, duree_s,
       CASE WHEN km > 0 THEN round(km * 1000, 1)::DOUBLE END AS distance_m,
       nullif(body ->> 'commentaire', '') AS commentaire, 'manual' AS source
FROM judged
WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT request_id, reject_reason FROM judged WHERE reject_reason IS NOT NULL
