WITH hourly AS (
    SELECT respondent, type_name, date_trunc('hour', period) AS period,
           last(value ORDER BY fetched_at, reading_id) AS value
    FROM fuel_readings WHERE type_name IS NOT NULL AND isfinite(value) GROUP BY ALL
), weighted AS (
    SELECT a.*, b.value AS near, if(abs(date_diff('hour', a.period, b.period)) = 84, 0.5, 1) AS weight
    FROM hourly a JOIN hourly b USING (respondent, type_name)
    WHERE b.period BETWEEN a.period - INTERVAL 84 HOUR AND a.period + INTERVAL 84 HOUR
), trends AS (
    SELECT respondent, type_name, period, value, sum(weight * near) / sum(weight) AS trend FROM weighted GROUP BY ALL
), days AS (
    SELECT *, avg(value - trend) OVER (PARTITION BY respondent, type_name, hour(period)) AS daily FROM trends
), weeks AS (
    SELECT *, avg(value - trend - daily) OVER (PARTITION BY respondent, type_name, isodow(period)) AS weekly FROM days
)
SELECT *, value - daily - weekly AS adjusted, adjusted - trend AS remainder FROM weeks
