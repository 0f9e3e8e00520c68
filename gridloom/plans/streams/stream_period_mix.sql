-- Each hour's total and dominant fuel among the latest readings.
WITH latest AS (
    SELECT respondent, type_name, period, arg_max(value, (fetched_at, reading_id)) AS value
    FROM fuel_readings
    WHERE type_name IS NOT NULL AND isfinite(value)
    GROUP BY ALL
)
SELECT respondent, period, count(*)::INT AS n_fuels, sum(value) AS total_generation,
       first(type_name ORDER BY value DESC, type_name) AS dominant_fuel,
       100 * max(value) / nullif(sum(value), 0) AS dominant_percentage
FROM latest
GROUP BY ALL
