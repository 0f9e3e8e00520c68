-- The hourly profile of every requested date range.
WITH complete AS (
    SELECT * FROM fuel_readings WHERE type_name IS NOT NULL AND isfinite(value)
)
SELECT request_id, type_name, hour(period)::INT AS hour, count(*) AS n_readings, avg(value) AS avg_value
FROM dashboard_requests JOIN complete USING (respondent)
WHERE (date_from IS NULL OR period::DATE >= date_from) AND (date_to IS NULL OR period::DATE <= date_to)
GROUP BY ALL
