-- Chains of reported periods at most three hours apart.
WITH periods AS (
    SELECT respondent, period, count(*) AS n, max(value) AS peak,
           period > lag(period) OVER (PARTITION BY respondent ORDER BY period) + INTERVAL 3 HOUR AS breaks
    FROM fuel_readings
    WHERE isfinite(value)
    GROUP BY respondent, period
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY respondent ORDER BY period) AS chain FROM periods
)
SELECT respondent, min(period) AS first_period, max(period) AS last_period,
       sum(n)::BIGINT AS n_readings, max(peak) AS peak_value
FROM numbered
GROUP BY respondent, chain
