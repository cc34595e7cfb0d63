WITH RECURSIVE people AS (
    SELECT id, employee_id, dates.date_naissance AS born,
           lower(list_transform([nom], {{parts/non_blank}})[1]) AS last_name,
           lower(list_transform([prenom], {{parts/non_blank}})[1]) AS first_name
    FROM raw_rh
    JOIN ({{clean_dates}}) AS dates USING (id)
    JOIN (FROM ({{clean_ids}}) WHERE source_table = 'raw_rh') USING (id)
), links AS (
    SELECT a.id, b.id AS other FROM people AS a JOIN people AS b USING (employee_id)
    UNION
    SELECT a.id, b.id FROM people AS a JOIN people AS b USING (last_name, first_name, born)
), reach (id, other) AS (
    SELECT id, id FROM people
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
)
SELECT id, group_id,
       count(*) OVER (PARTITION BY group_id) AS nb_rows,
       count(DISTINCT employee_id) OVER (PARTITION BY group_id) AS nb_staff_numbers
FROM (SELECT id, min(other) AS group_id FROM reach GROUP BY id)
JOIN people USING (id)
