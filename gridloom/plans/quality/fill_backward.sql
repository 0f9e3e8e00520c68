-- Each null takes the nearest later entry of its column in the series.
WITH readings AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM fuel_readings
)
SELECT reading_id, respondent, type_name, period,
       last_value(value IGNORE NULLS) OVER series AS value,
       last_value(respondent_name IGNORE NULLS) OVER series AS respondent_name,
       last_value(fueltype IGNORE NULLS) OVER series AS fueltype,
       last_value(value_units IGNORE NULLS) OVER series AS value_units
FROM readings
WINDOW series AS (PARTITION BY respondent, type_name ORDER BY period DESC, reading_id DESC)
