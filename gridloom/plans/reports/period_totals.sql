-- Each respondent's total and dominant fuel per period.
WITH readings AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM fuel_readings
)
SELECT respondent, period, count(*) AS n_rows, count(value) AS n_values, coalesce(sum(value), 0) AS total_generation,
       first(type_name ORDER BY value DESC, type_name NULLS LAST) FILTER (value IS NOT NULL) AS dominant_fuel,
       max(value) AS dominant_value
FROM readings
GROUP BY ALL
