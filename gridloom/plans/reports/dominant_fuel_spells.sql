-- Runs of consecutive hours with the same dominant fuel.
WITH latest AS (
    SELECT respondent, type_name, date_trunc('hour', period) AS period,
           arg_max(value, (fetched_at, reading_id)) AS value
    FROM fuel_readings
    WHERE type_name IS NOT NULL AND isfinite(value)
    GROUP BY ALL
), leaders AS (
    SELECT respondent, period, first(type_name ORDER BY value DESC, type_name) AS dominant_fuel, max(value) AS top
    FROM latest
    GROUP BY ALL
), marked AS (
    SELECT *, lag(dominant_fuel) OVER clock = dominant_fuel
              AND lag(period) OVER clock = period - INTERVAL 1 HOUR AS goes_on
    FROM leaders
    WINDOW clock AS (PARTITION BY respondent ORDER BY period)
), numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY respondent ORDER BY period) AS spell FROM marked
)
SELECT respondent, min(period) AS spell_start, max(period) AS spell_end, dominant_fuel,
       count(*) AS n_hours, sum(top) AS energy
FROM numbered
GROUP BY respondent, spell, dominant_fuel
