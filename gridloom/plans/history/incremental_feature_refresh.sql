-- Features of all readings, compared with those of the readings fetched before the last refresh.
WITH complete AS (
    SELECT * FROM fuel_readings WHERE type_name IS NOT NULL AND isfinite(value)
), latest AS (
    SELECT is_old, respondent, type_name, period, arg_max(value, (fetched_at, reading_id)) AS value
    FROM (SELECT *, false AS is_old FROM complete
          UNION ALL SELECT *, true FROM complete WHERE fetched_at < TIMESTAMP '2024-03-06')
    GROUP BY ALL
), features AS (
    SELECT *,
           lag(value, 1) OVER series AS value_lag_1,
           lag(value, 24) OVER series AS value_lag_24,
           lag(value, 168) OVER series AS value_lag_168,
           CASE WHEN count(value) OVER last_168 = 168 THEN max(value) OVER last_168 END AS value_rolling_max_168,
           [value, value_lag_1, value_lag_24, value_lag_168, value_rolling_max_168] AS numbers
    FROM latest
    WINDOW series AS (PARTITION BY is_old, respondent, type_name ORDER BY period),
           last_168 AS (series ROWS 167 PRECEDING)
)
SELECT fresh.* EXCLUDE (is_old, numbers),
       CASE WHEN stale.is_old IS NULL THEN 'inserted'
            WHEN fresh.numbers IS DISTINCT FROM stale.numbers THEN 'updated' ELSE 'unchanged' END AS action
FROM (SELECT * FROM features WHERE NOT is_old) AS fresh
LEFT JOIN (SELECT * FROM features WHERE is_old) AS stale USING (respondent, type_name, period)
