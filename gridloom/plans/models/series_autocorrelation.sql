-- Autocorrelations of each series and of its differences.
WITH latest AS (
    SELECT respondent, type_name, period, arg_max(value, (fetched_at, reading_id)) AS value
    FROM fuel_readings
    WHERE type_name IS NOT NULL AND isfinite(value)
    GROUP BY ALL
), variants AS (
    SELECT respondent, type_name, period, 0 AS d, value AS x FROM latest
    UNION ALL
    SELECT respondent, type_name, period, 1, value - lag(value) OVER series
    FROM latest
    WINDOW series AS (PARTITION BY respondent, type_name ORDER BY period)
), centred AS (
    SELECT respondent, type_name, d, row_number() OVER (whole ORDER BY period) AS place,
           x - avg(x) OVER whole AS deviation,
           CASE WHEN min(x) OVER whole < max(x) OVER whole
                THEN var_pop(x) OVER whole * count(*) OVER whole END AS squares
    FROM variants
    WHERE x IS NOT NULL
    WINDOW whole AS (PARTITION BY respondent, type_name, d)
), shifted AS (
    SELECT *, unnest(range(1, 169))::INT AS lag FROM centred
)
SELECT respondent, type_name, d, lag, count(*) AS n_pairs,
       sum(earlier.deviation * centred.deviation) / max(centred.squares) AS acf
FROM (SELECT * REPLACE (place + lag AS place) FROM shifted) AS earlier
JOIN centred USING (respondent, type_name, d, place)
GROUP BY ALL
