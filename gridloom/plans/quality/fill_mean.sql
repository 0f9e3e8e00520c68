-- Each null takes its column's table-wide mean.
WITH readings AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM fuel_readings
), gappy AS (
    SELECT reading_id, type_name, value AS level,
           lag(value, 24) OVER series AS lagged, value - lag(value) OVER series AS change
    FROM readings
    WINDOW series AS (PARTITION BY respondent, type_name ORDER BY period, reading_id)
)
SELECT reading_id, type_name,
       coalesce(level, avg(level) OVER ()) AS value,
       coalesce(lagged, avg(lagged) OVER ()) AS value_lag_24,
       coalesce(change, avg(change) OVER ()) AS value_diff_1,
       (list_count([value, value_lag_24, value_diff_1]) - list_count([level, lagged, change]))::INT AS n_filled
FROM gappy
