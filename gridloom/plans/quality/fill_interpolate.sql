-- Linear interpolation in time; leading nulls stay and trailing ones repeat the last value.
WITH readings AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM fuel_readings
), anchored AS (
    SELECT *, last_value(point IGNORE NULLS) OVER series AS earlier, lead(point IGNORE NULLS) OVER series AS later
    FROM (SELECT *, CASE WHEN value IS NOT NULL THEN {t: epoch_us(period), v: value} END AS point FROM readings)
    WINDOW series AS (PARTITION BY respondent, type_name ORDER BY period, reading_id)
)
SELECT reading_id, respondent, type_name, period,
       coalesce(point.v,
                earlier.v + (later.v - earlier.v) * (epoch_us(period) - earlier.t) / nullif(later.t - earlier.t, 0),
                earlier.v) AS value,
       point IS NULL AND earlier IS NOT NULL AS was_filled
FROM anchored
