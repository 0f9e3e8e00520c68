-- Each series from its first value on; a series without values stays whole.
WITH readings AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM fuel_readings
)
SELECT reading_id, respondent, type_name, period, value
FROM readings
WINDOW series AS (PARTITION BY respondent, type_name ORDER BY period, reading_id)
QUALIFY count(value) OVER series > 0 OR count(value) OVER (PARTITION BY respondent, type_name) = 0
