SELECT request_id, received_at, repeats_request_id,
       (epoch_us(received_at) - epoch_us(earlier)) // 1000000 AS seconds_later
FROM (
    SELECT *, lag(request_id) OVER same_body AS repeats_request_id, lag(received_at) OVER same_body AS earlier
    FROM (SELECT DISTINCT * FROM submissions WHERE body_json IS NOT NULL)
    WINDOW same_body AS (PARTITION BY body_json ORDER BY received_at, request_id)
)
WHERE received_at <= earlier + INTERVAL 10 MINUTE
