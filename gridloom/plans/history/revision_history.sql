-- Every version of every reading.
WITH readings AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM fuel_readings
), reports AS (
    SELECT respondent, type_name, period, fetched_at, last(value ORDER BY reading_id) AS value, count(*) AS n_rows
    FROM readings
    GROUP BY ALL
), changes AS (
    SELECT *
    FROM reports
    WINDOW fetches AS (PARTITION BY respondent, type_name, period ORDER BY fetched_at)
    QUALIFY row_number() OVER fetches = 1 OR value IS DISTINCT FROM lag(value) OVER fetches
)
SELECT respondent, type_name, period, (row_number() OVER fetches)::INT AS version, value, fetched_at AS valid_from,
       lead(fetched_at) OVER fetches AS valid_to, value - lag(value) OVER fetches AS revision
FROM changes
WINDOW fetches AS (PARTITION BY respondent, type_name, period ORDER BY fetched_at)
