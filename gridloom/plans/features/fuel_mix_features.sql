-- Each reading with its hour's dominant fuel and total, its share and its fuel flags.
WITH readings AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM fuel_readings
), vocabulary AS (
    SELECT coalesce(list(DISTINCT type_name ORDER BY type_name), []) AS labels
    FROM readings
    WHERE type_name IS NOT NULL
)
SELECT reading_id, respondent, type_name, period, value,
       first_value(CASE WHEN value IS NOT NULL THEN type_name END)
           OVER (mix ORDER BY value DESC NULLS LAST, type_name NULLS LAST) AS dominant_fuel,
       [label IS NOT DISTINCT FROM type_name FOR label IN labels] AS fuel_flags,
       coalesce(sum(value) OVER mix, 0) AS total_generation,
       100 * value / nullif(sum(value) OVER mix, 0) AS fuel_percentage
FROM (SELECT *, (SELECT labels FROM vocabulary) AS labels FROM readings)
WINDOW mix AS (PARTITION BY respondent, period)
