-- Outliers against each series' own statistics.
WITH readings AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM fuel_readings
), measured AS (
    SELECT *, quantile_cont(value, 0.25) OVER whole AS q1, quantile_cont(value, 0.75) OVER whole AS q3,
           (value - avg(value) OVER whole) / nullif(stddev_samp(value) OVER whole, 0) AS zscore
    FROM readings
    WINDOW whole AS (PARTITION BY respondent, type_name)
)
SELECT respondent, type_name, count(*) AS n_rows, count(value) AS n_values, q1, q3,
       count(*) FILTER (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_iqr_outliers,
       count(*) FILTER (abs(zscore) > 3) AS n_zscore_outliers
FROM measured
GROUP BY ALL
