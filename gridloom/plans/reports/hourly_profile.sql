-- Average output by fuel and hour of day in the default date range.
WITH complete AS (
    SELECT * FROM fuel_readings WHERE type_name IS NOT NULL AND isfinite(value)
)
SELECT type_name, hour(period)::INT AS hour, count(*) AS n_readings, avg(value) AS avg_value
FROM complete
WHERE period::DATE BETWEEN DATE '2024-02-26' AND DATE '2024-03-10'
GROUP BY ALL
