-- Each reading with its series' earlier values.
WITH readings AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM fuel_readings
)
SELECT reading_id, respondent, type_name, period, value,
       lag(value, 1) OVER series AS value_lag_1,
       lag(value, 2) OVER series AS value_lag_2,
       lag(value, 3) OVER series AS value_lag_3,
       lag(value, 6) OVER series AS value_lag_6,
       lag(value, 12) OVER series AS value_lag_12,
       lag(value, 24) OVER series AS value_lag_24,
       lag(value, 48) OVER series AS value_lag_48,
       lag(value, 168) OVER series AS value_lag_168
FROM readings
WINDOW series AS (PARTITION BY respondent, type_name ORDER BY period, reading_id)
