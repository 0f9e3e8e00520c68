-- Features scaled to mean 0 and population deviation 1.
WITH readings AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM fuel_readings
), unscaled AS (
    SELECT reading_id, type_name, hour(period)::INT AS hour, month(period)::INT AS month,
           quarter(period) AS quarter, sin(2 * pi() * hour(period) / 24) AS hour_sin,
           (isodow(period) >= 6)::INT AS is_weekend, value, lag(value, 24) OVER series AS value_lag_24
    FROM readings
    WINDOW series AS (PARTITION BY respondent, type_name ORDER BY period, reading_id)
)
SELECT reading_id, type_name, hour, month,
       (quarter - avg(quarter) OVER ())
           / coalesce(nullif(stddev_pop(quarter) OVER (), 0), 1) AS quarter,
       (hour_sin - avg(hour_sin) OVER ())
           / coalesce(nullif(stddev_pop(hour_sin) OVER (), 0), 1) AS hour_sin,
       (is_weekend - avg(is_weekend) OVER ())
           / coalesce(nullif(stddev_pop(is_weekend) OVER (), 0), 1) AS is_weekend,
       (value - avg(value) OVER ())
           / coalesce(nullif(stddev_pop(value) OVER (), 0), 1) AS value,
       (value_lag_24 - avg(value_lag_24) OVER ())
           / coalesce(nullif(stddev_pop(value_lag_24) OVER (), 0), 1) AS value_lag_24
FROM unscaled
