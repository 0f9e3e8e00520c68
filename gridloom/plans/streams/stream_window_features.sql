-- Window features of the latest finite demand.
WITH demand AS (
    SELECT respondent, period, arg_max(value, (fetched_at, demand_id)) AS value
    FROM demand_readings
    WHERE isfinite(value)
    GROUP BY ALL
)
SELECT respondent, period, value,
       lag(value, 1) OVER series AS value_lag_1,
       lag(value, 24) OVER series AS value_lag_24,
       lag(value, 168) OVER series AS value_lag_168,
       value - lag(value) OVER series AS value_diff_1,
       CASE WHEN count(value) OVER last_24 = 24 THEN avg(value) OVER last_24 END AS value_rolling_mean_24,
       CASE WHEN count(value) OVER last_24 = 24 THEN stddev_samp(value) OVER last_24 END AS value_rolling_std_24
FROM demand
WINDOW series AS (PARTITION BY respondent ORDER BY period),
       last_24 AS (series ROWS 23 PRECEDING)
