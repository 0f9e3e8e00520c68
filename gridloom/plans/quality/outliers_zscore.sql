-- Readings beyond three deviations from the table's mean.
WITH readings AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM fuel_readings
)
SELECT reading_id, respondent, type_name, period, value,
       coalesce(abs(value - avg(value) OVER ()) / nullif(stddev_samp(value) OVER (), 0) > 3, false) AS is_outlier
FROM readings
