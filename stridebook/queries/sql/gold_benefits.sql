WITH staff AS (FROM employees), sessions AS (FROM activities)
{{parts/benefits}}
