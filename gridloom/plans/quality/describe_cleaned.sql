-- Summary statistics of the cleaned table.
WITH complete AS (
    SELECT * FROM fuel_readings WHERE type_name IS NOT NULL AND isfinite(value)
), cleaned AS (
    SELECT value, period,
           hour(period)::INT AS hour, (isodow(period) - 1)::INT AS day_of_week, day(period)::INT AS day_of_month,
           month(period)::INT AS month, quarter(period)::INT AS quarter, year(period)::INT AS year,
           sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
           sin(2 * pi() * day_of_week / 7) AS day_sin, cos(2 * pi() * day_of_week / 7) AS day_cos,
           sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
           (day_of_week >= 4)::INT AS is_weekend,
           (hour BETWEEN 8 AND 17)::INT AS is_business_hour, (hour BETWEEN 16 AND 20)::INT AS is_peak_hour,
           ['winter', 'spring', 'summer', 'fall'][month % 12 // 3 + 1] AS season
    FROM complete
), numbers AS (
    SELECT COLUMNS(*)::DOUBLE FROM (SELECT * EXCLUDE (season) REPLACE (epoch(period) AS period) FROM cleaned)
    UNION ALL BY NAME SELECT NULL AS value
)
SELECT column_name, count(entry) AS n, avg(entry) AS mean,
       CASE WHEN column_name <> 'period' THEN stddev_samp(entry) END AS std,
       min(entry) AS min, quantile_cont(entry, 0.25) AS q1, quantile_cont(entry, 0.5) AS median,
       quantile_cont(entry, 0.75) AS q3, max(entry) AS max
FROM numbers UNPIVOT INCLUDE NULLS (entry FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
