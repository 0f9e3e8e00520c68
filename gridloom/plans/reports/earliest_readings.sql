-- Each respondent's first five complete readings.
WITH complete AS (
    SELECT * FROM fuel_readings WHERE type_name IS NOT NULL AND isfinite(value)
)
SELECT reading_id, respondent, type_name, period, value,
       (row_number() OVER (PARTITION BY respondent ORDER BY period, type_name, reading_id))::INT AS position
FROM complete
QUALIFY position <= 5
