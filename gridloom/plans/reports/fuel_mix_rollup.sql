-- Energy and fuel shares at four grains.
WITH latest AS (
    SELECT respondent, type_name, period, arg_max(value, (fetched_at, reading_id)) AS value
    FROM fuel_readings
    WHERE type_name IS NOT NULL AND isfinite(value)
    GROUP BY ALL
), bucketed AS (
    SELECT *, 'day' AS grain, period::DATE AS bucket FROM latest
    UNION ALL SELECT *, 'month', date_trunc('month', period)::DATE FROM latest
    UNION ALL SELECT *, 'year', date_trunc('year', period)::DATE FROM latest
    UNION ALL SELECT *, 'all', NULL FROM latest
)
SELECT grain, bucket, respondent, type_name, count(*) AS n_readings, sum(value) AS energy, max(value) AS peak_value,
       100 * sum(value) / nullif(sum(sum(value)) OVER (PARTITION BY grain, bucket, respondent), 0) AS fuel_percentage
FROM bucketed
GROUP BY grain, bucket, respondent, type_name
