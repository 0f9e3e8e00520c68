-- The table that is saved, which loading must give back.
WITH readings AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM fuel_readings
)
SELECT *, hour(period)::INT AS hour, sin(2 * pi() * hour(period) / 24) AS hour_sin, value IS NULL AS is_missing
FROM readings
