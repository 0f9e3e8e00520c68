-- Average output by respondent, fuel and hour of day.
WITH complete AS (
    SELECT * FROM fuel_readings WHERE type_name IS NOT NULL AND isfinite(value)
)
SELECT respondent, type_name, hour(period)::INT AS hour, count(*) AS n_readings, avg(value) AS avg_value,
       max(period) AS last_period
FROM complete
GROUP BY ALL
