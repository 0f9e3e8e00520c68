-- Leave-one-out errors of the four fill strategies.
WITH latest AS (
    SELECT respondent, type_name, period, arg_max(value, (fetched_at, reading_id)) AS value
    FROM fuel_readings
    WHERE type_name IS NOT NULL AND isfinite(value)
    GROUP BY ALL
), errors AS (
    SELECT respondent, type_name,
           lag(value) OVER series - value AS forward_fill,
           lead(value) OVER series - value AS backward_fill,
           forward_fill + (backward_fill - forward_fill) * epoch(period - lag(period) OVER series)
               / epoch(lead(period) OVER series - lag(period) OVER series) AS interpolate,
           (sum(value) OVER whole - value) / (count(*) OVER whole - 1) - value AS mean
    FROM latest
    WINDOW whole AS (PARTITION BY respondent, type_name), series AS (whole ORDER BY period)
    QUALIFY interpolate IS NOT NULL
)
SELECT respondent, type_name, strategy, count(*) AS n_scored, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM errors UNPIVOT (miss FOR strategy IN (forward_fill, backward_fill, interpolate, mean))
GROUP BY ALL
