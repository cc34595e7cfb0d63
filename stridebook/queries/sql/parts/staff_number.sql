lambda spelling: list_transform(
    list_transform([spelling], {{parts/non_blank}}),
    lambda trimmed: CASE
        WHEN regexp_full_match(trimmed, {{parts/decimal_number}}) AND abs(try_cast(trimmed AS DOUBLE)) < 1e15
        THEN try_cast(trunc(try_cast(trimmed AS DECIMAL(38, 20))) AS BIGINT)::VARCHAR
        ELSE trimmed
    END
)[1]
