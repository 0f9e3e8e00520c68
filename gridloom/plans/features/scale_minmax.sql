-- Features scaled to the range 0 to 1.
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
       (quarter - min(quarter) OVER ())
           / coalesce(nullif(max(quarter) OVER () - min(quarter) OVER (), 0), 1) AS quarter,
       (hour_sin - min(hour_sin) OVER ())
           / coalesce(nullif(max(hour_sin) OVER () - min(hour_sin) OVER (), 0), 1) AS hour_sin,
       (is_weekend - min(is_weekend) OVER ())
           / coalesce(nullif(max(is_weekend) OVER () - min(is_weekend) OVER (), 0), 1) AS is_weekend,
       (value - min(value) OVER ())
           / coalesce(nullif(max(value) OVER () - min(value) OVER (), 0), 1) AS value,
       (value_lag_24 - min(value_lag_24) OVER ())
           / coalesce(nullif(max(value_lag_24) OVER () - min(value_lag_24) OVER (), 0), 1) AS value_lag_24
FROM unscaled
