lambda cell: CASE
    WHEN lower(regexp_replace(cell, {{parts/padding}}, '', 'g')) NOT IN ('', 'nan', 'none')
    THEN regexp_replace(cell, {{parts/padding}}, '', 'g')
END
