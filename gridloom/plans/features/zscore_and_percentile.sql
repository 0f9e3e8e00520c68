-- Table-wide z-score and mean rank.
WITH readings AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM fuel_readings
)
SELECT reading_id, value,
       (value - avg(value) OVER ()) / nullif(stddev_samp(value) OVER (), 0) AS value_zscore,
       CASE WHEN value IS NOT NULL THEN
           (rank() OVER (ORDER BY value NULLS LAST) + (count(*) OVER (PARTITION BY value) - 1) / 2)
           / count(value) OVER ()
       END AS value_percentile
FROM readings
