SELECT *, CASE WHEN json_type(try_cast(metadata AS JSON)) = 'OBJECT' THEN try_cast(metadata AS JSON) END AS details
FROM flow_runs
