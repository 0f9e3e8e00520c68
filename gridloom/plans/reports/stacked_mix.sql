-- The bands of the stacked area chart in the default date range.
WITH latest AS (
    SELECT respondent, type_name, period, arg_max(value, (fetched_at, reading_id)) AS value
    FROM fuel_readings
    WHERE type_name IS NOT NULL AND isfinite(value)
    GROUP BY ALL
)
SELECT respondent, period, type_name, value,
       coalesce(sum(value) OVER below, 0) AS band_start, band_start + value AS band_end
FROM latest
WHERE period::DATE BETWEEN DATE '2024-02-26' AND DATE '2024-03-10'
WINDOW below AS (PARTITION BY respondent, period ORDER BY type_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
