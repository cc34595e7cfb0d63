WITH staff AS ({{employees_upsert}}), sessions AS (FROM activities)
{{parts/benefits}}
