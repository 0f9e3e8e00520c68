-- Rolling statistics over full windows that end with the reading.
WITH readings AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM fuel_readings
)
SELECT reading_id, respondent, type_name, period, value,
       CASE WHEN count(value) OVER last_3 = 3 THEN avg(value) OVER last_3 END AS value_rolling_mean_3,
       CASE WHEN count(value) OVER last_3 = 3 THEN stddev_samp(value) OVER last_3 END AS value_rolling_std_3,
       CASE WHEN count(value) OVER last_3 = 3 THEN min(value) OVER last_3 END AS value_rolling_min_3,
       CASE WHEN count(value) OVER last_3 = 3 THEN max(value) OVER last_3 END AS value_rolling_max_3,
       CASE WHEN count(value) OVER last_6 = 6 THEN avg(value) OVER last_6 END AS value_rolling_mean_6,
       CASE WHEN count(value) OVER last_6 = 6 THEN stddev_samp(value) OVER last_6 END AS value_rolling_std_6,
       CASE WHEN count(value) OVER last_6 = 6 THEN min(value) OVER last_6 END AS value_rolling_min_6,
       CASE WHEN count(value) OVER last_6 = 6 THEN max(value) OVER last_6 END AS value_rolling_max_6,
       CASE WHEN count(value) OVER last_12 = 12 THEN avg(value) OVER last_12 END AS value_rolling_mean_12,
       CASE WHEN count(value) OVER last_12 = 12 THEN stddev_samp(value) OVER last_12 END AS value_rolling_std_12,
       CASE WHEN count(value) OVER last_12 = 12 THEN min(value) OVER last_12 END AS value_rolling_min_12,
       CASE WHEN count(value) OVER last_12 = 12 THEN max(value) OVER last_12 END AS value_rolling_max_12,
       CASE WHEN count(value) OVER last_24 = 24 THEN avg(value) OVER last_24 END AS value_rolling_mean_24,
       CASE WHEN count(value) OVER last_24 = 24 THEN stddev_samp(value) OVER last_24 END AS value_rolling_std_24,
       CASE WHEN count(value) OVER last_24 = 24 THEN min(value) OVER last_24 END AS value_rolling_min_24,
       CASE WHEN count(value) OVER last_24 = 24 THEN max(value) OVER last_24 END AS value_rolling_max_24,
       CASE WHEN count(value) OVER last_48 = 48 THEN avg(value) OVER last_48 END AS value_rolling_mean_48,
       CASE WHEN count(value) OVER last_48 = 48 THEN stddev_samp(value) OVER last_48 END AS value_rolling_std_48,
       CASE WHEN count(value) OVER last_48 = 48 THEN min(value) OVER last_48 END AS value_rolling_min_48,
       CASE WHEN count(value) OVER last_48 = 48 THEN max(value) OVER last_48 END AS value_rolling_max_48,
       CASE WHEN count(value) OVER last_168 = 168 THEN avg(value) OVER last_168 END AS value_rolling_mean_168,
       CASE WHEN count(value) OVER last_168 = 168 THEN stddev_samp(value) OVER last_168 END AS value_rolling_std_168,
       CASE WHEN count(value) OVER last_168 = 168 THEN min(value) OVER last_168 END AS value_rolling_min_168,
       CASE WHEN count(value) OVER last_168 = 168 THEN max(value) OVER last_168 END AS value_rolling_max_168
FROM readings
WINDOW series AS (PARTITION BY respondent, type_name ORDER BY period, reading_id),
       last_3 AS (series ROWS 2 PRECEDING),
       last_6 AS (series ROWS 5 PRECEDING),
       last_12 AS (series ROWS 11 PRECEDING),
       last_24 AS (series ROWS 23 PRECEDING),
       last_48 AS (series ROWS 47 PRECEDING),
       last_168 AS (series ROWS 167 PRECEDING)
