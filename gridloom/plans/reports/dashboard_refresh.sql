-- The hourly profile of each respondent's newest snapshot.
WITH newest AS (
    SELECT * FROM fuel_readings QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY respondent)
), shown AS (
    SELECT *, min(period::DATE) OVER whole AS date_from, max(period::DATE) OVER whole AS date_to
    FROM newest
    WHERE type_name IS NOT NULL AND isfinite(value)
    WINDOW whole AS (PARTITION BY respondent)
)
SELECT respondent, type_name, hour(period)::INT AS hour, fetched_at AS snapshot_at, date_from, date_to,
       count(*) AS n_readings, avg(value) AS avg_value
FROM shown
GROUP BY ALL
