-- The default respondent's raw readings in the default date range.
WITH readings AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM fuel_readings
)
SELECT reading_id, respondent, type_name, period, value
FROM readings
WHERE respondent = 'ZQNT' AND period::DATE BETWEEN DATE '2024-02-26' AND DATE '2024-03-10'
