-- The newest row per respondent, fuel and period.
WITH readings AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM fuel_readings
)
SELECT respondent, type_name, period, reading_id, fetched_at, value
FROM readings
QUALIFY row_number() OVER (PARTITION BY respondent, type_name, period ORDER BY fetched_at DESC, reading_id DESC) = 1
