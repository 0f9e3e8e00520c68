-- New, revised, unchanged and late readings per snapshot.
WITH readings AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM fuel_readings
), reports AS (
    SELECT respondent, type_name, period, fetched_at, last(value ORDER BY reading_id) AS value, count(*) AS n_rows
    FROM readings
    GROUP BY ALL
), compared AS (
    SELECT *, row_number() OVER fetches = 1 AS is_new, value IS DISTINCT FROM lag(value) OVER fetches AS differs,
           max(period) OVER (PARTITION BY respondent ORDER BY fetched_at
                             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS reached
    FROM reports
    WINDOW fetches AS (PARTITION BY respondent, type_name, period ORDER BY fetched_at)
)
SELECT respondent, fetched_at, sum(n_rows)::BIGINT AS n_rows, count(*) FILTER (is_new) AS n_new,
       count(*) FILTER (NOT is_new AND differs) AS n_revised,
       count(*) FILTER (NOT is_new AND NOT differs) AS n_unchanged,
       count(*) FILTER (is_new AND period < reached) AS n_late
FROM compared
GROUP BY ALL
