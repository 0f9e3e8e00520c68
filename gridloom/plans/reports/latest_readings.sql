-- Each respondent's newest ten pages of raw rows.
WITH readings AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM fuel_readings
)
SELECT reading_id, respondent, type_name, period, value,
       (row_number() OVER newest_first)::INT AS position, ceil(position / 5000)::INT AS page_no
FROM readings
WINDOW newest_first AS (PARTITION BY respondent ORDER BY period DESC, type_name NULLS LAST, reading_id)
QUALIFY position <= 50000
