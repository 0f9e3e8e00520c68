-- Lags and a trailing window in clock hours.
WITH latest AS (
    SELECT respondent, type_name, period, arg_max(value, (fetched_at, reading_id)) AS value
    FROM fuel_readings
    WHERE type_name IS NOT NULL AND isfinite(value)
    GROUP BY ALL
)
SELECT respondent, type_name, period, value,
       max(value) OVER (series RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
           AS value_lag_1h,
       max(value) OVER (series RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 24 HOUR PRECEDING)
           AS value_lag_24h,
       max(value) OVER (series RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 168 HOUR PRECEDING)
           AS value_lag_168h,
       (count(*) OVER past_day)::INT AS n_24h,
       avg(value) OVER past_day AS mean_24h,
       stddev_samp(value) OVER past_day AS std_24h,
       min(value) OVER past_day AS min_24h,
       max(value) OVER past_day AS max_24h
FROM latest
WINDOW series AS (PARTITION BY respondent, type_name ORDER BY period),
       past_day AS (series RANGE INTERVAL '23:59:59.999999' PRECEDING)
