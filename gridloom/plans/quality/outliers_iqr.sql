-- Readings beyond 1.5 interquartile ranges from the table's quartiles.
WITH readings AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM fuel_readings
), measured AS (
    SELECT *, (SELECT quantile_cont(value, 0.25) FROM readings) AS q1,
           (SELECT quantile_cont(value, 0.75) FROM readings) AS q3
    FROM readings
)
SELECT reading_id, value, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound,
       coalesce(value < lower_bound OR value > upper_bound, false) AS is_outlier
FROM measured
