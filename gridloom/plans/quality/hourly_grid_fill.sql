-- Every hour of each series' span, absent ones interpolated.
WITH latest AS (
    SELECT respondent, type_name, date_trunc('hour', period) AS period,
           arg_max(value, (fetched_at, reading_id)) AS value
    FROM fuel_readings
    WHERE type_name IS NOT NULL AND isfinite(value)
    GROUP BY ALL
), grid AS (
    SELECT respondent, type_name, unnest(generate_series(min(period), max(period), INTERVAL 1 HOUR)) AS period
    FROM latest
    GROUP BY respondent, type_name
), anchored AS (
    SELECT *, lag(point IGNORE NULLS) OVER series AS earlier, lead(point IGNORE NULLS) OVER series AS later
    FROM grid
    LEFT JOIN (SELECT *, {t: epoch(period), v: value} AS point FROM latest) USING (respondent, type_name, period)
    WINDOW series AS (PARTITION BY respondent, type_name ORDER BY period)
)
SELECT respondent, type_name, period,
       coalesce(point.v, earlier.v + (later.v - earlier.v) * (epoch(period) - earlier.t) / (later.t - earlier.t))
           AS value,
       point IS NULL AS is_filled
FROM anchored
