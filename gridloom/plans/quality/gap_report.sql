-- Runs of hours without a value.
WITH readings AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM fuel_readings
), seen AS (
    SELECT respondent, type_name, date_trunc('hour', period) AS period, count(value) > 0 AS covered
    FROM readings
    WHERE type_name IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT respondent, type_name, unnest(generate_series(min(period), max(period), INTERVAL 1 HOUR)) AS period
    FROM seen
    GROUP BY respondent, type_name
), uncovered AS (
    SELECT *, count(*) FILTER (covered) OVER (whole ORDER BY period) AS n_before,
           count(*) FILTER (covered) OVER whole AS n_covered
    FROM grid LEFT JOIN seen USING (respondent, type_name, period)
    WINDOW whole AS (PARTITION BY respondent, type_name)
    QUALIFY covered IS NOT TRUE
)
SELECT respondent, type_name, min(period) AS gap_start, max(period) AS gap_end,
       count(*) AS n_hours, count(*) - count(covered) AS n_absent,
       CASE WHEN n_covered = 0 THEN 'whole' WHEN n_before = 0 THEN 'leading'
            WHEN n_before = n_covered THEN 'trailing' ELSE 'inner' END AS kind
FROM uncovered
GROUP BY respondent, type_name, n_before, n_covered
