WITH answers AS (
    SELECT * FROM chat_responses
    WHERE attempt BETWEEN 1 AND 4
    QUALIFY row_number() OVER (PARTITION BY activity_id, attempt ORDER BY response_id DESC) = 1
), posts AS (
    SELECT id,
           min(attempt) FILTER (http_status = 200 AND body = 'ok') AS accepted_at,
           max('HTTP ' || http_status || coalesce(': ' || left(body, 200), '')) FILTER (attempt = 4) AS refusal
    FROM activities
    LEFT JOIN answers ON activity_id = id
    WHERE source = 'manual'
    GROUP BY id
)
SELECT 'outbox/' || id || '/new' AS message_key,
       TIMESTAMP '2026-01-05 09:00:00' AS attempted_at,
       accepted_at IS NOT NULL AS accepted,
       coalesce(accepted_at, 4) AS attempts,
       CASE WHEN accepted_at IS NULL THEN coalesce(refusal, 'no answer') END AS error
FROM posts
