SELECT id,
       CASE WHEN lower(answer) = 'runing' THEN 'Running' ELSE upper(left(answer, 1)) || lower(substr(answer, 2)) END
           AS sport,
       coalesce(lower(answer) = 'runing', false) AS typo_fixed
FROM (SELECT id, list_transform([pratique_sport], {{parts/non_blank}})[1] AS answer FROM raw_sport)
