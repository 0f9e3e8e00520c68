-- All complete readings, numbered in time order.
WITH complete AS (
    SELECT * FROM fuel_readings WHERE type_name IS NOT NULL AND isfinite(value)
)
SELECT row_number() OVER (ORDER BY period, type_name, reading_id) AS position,
       reading_id, respondent, type_name, period, value
FROM complete
