-- Readings more than three deviations from the earlier readings of their series.
WITH complete AS (
    SELECT * FROM fuel_readings WHERE type_name IS NOT NULL AND isfinite(value)
)
SELECT reading_id, respondent, type_name, period, value, count(*) OVER history AS n_history,
       (value - avg(value) OVER history) / stddev_samp(value) OVER history AS zscore
FROM complete
WINDOW history AS (PARTITION BY respondent, type_name ORDER BY reading_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY n_history >= 24 AND min(value) OVER history < max(value) OVER history AND abs(zscore) > 3
