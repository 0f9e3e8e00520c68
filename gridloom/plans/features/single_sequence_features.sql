-- Lags and windows over the whole table as one sequence.
WITH readings AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM fuel_readings
)
SELECT reading_id, row_number() OVER series AS position, value,
       lag(value, 1) OVER series AS value_lag_1,
       lag(value, 24) OVER series AS value_lag_24,
       lag(value, 168) OVER series AS value_lag_168,
       value - lag(value, 24) OVER series AS value_diff_24,
       CASE WHEN count(value) OVER last_24 = 24 THEN avg(value) OVER last_24 END AS value_rolling_mean_24,
       CASE WHEN count(value) OVER last_168 = 168 THEN max(value) OVER last_168 END AS value_rolling_max_168
FROM readings
WINDOW series AS (ORDER BY period, type_name NULLS LAST, reading_id),
       last_24 AS (series ROWS 23 PRECEDING),
       last_168 AS (series ROWS 167 PRECEDING)
