SELECT source_table, id, list_transform([id_salarie], {{parts/staff_number}})[1] AS employee_id
FROM (
    SELECT 'raw_rh' AS source_table, id, id_salarie FROM raw_rh
    UNION ALL
    SELECT 'raw_sport', id, id_salarie FROM raw_sport
)
