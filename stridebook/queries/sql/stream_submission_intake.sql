SELECT received_at::DATE AS jour,
       coalesce(reject_reason, 'accepted') AS outcome,
       count(*) AS nb_requests,
       count(DISTINCT employee_id) AS nb_athletes,
       coalesce(sum(duree_s), 0)::BIGINT AS total_duree_s
FROM ({{submission_intake}})
JOIN (SELECT DISTINCT request_id, received_at FROM submissions) USING (request_id)
GROUP BY jour, outcome
