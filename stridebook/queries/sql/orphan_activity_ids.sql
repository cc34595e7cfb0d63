SELECT employee_id, nb_activites, first_activity, last_activity,
       CASE
           WHEN cleaned IN (SELECT list_transform([id], {{parts/staff_number}})[1] FROM employees) THEN 'spelling'
           WHEN cleaned IN (SELECT hr.employee_id FROM ({{parts/latest_hr_rows}}) AS hr) THEN 'pending_hr'
           ELSE 'unknown'
       END AS cause
FROM (
    SELECT employee_id,
           list_transform([employee_id], {{parts/staff_number}})[1] AS cleaned,
           count(*) AS nb_activites,
           min(date_debut) AS first_activity,
           max(date_debut) AS last_activity
    FROM activities
    WHERE employee_id NOT IN (SELECT id FROM employees)
    GROUP BY employee_id
)
