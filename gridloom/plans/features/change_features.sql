-- Differences, and relative changes of the forward-filled value.
WITH readings AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM fuel_readings
), padded AS (
    SELECT *, last_value(value IGNORE NULLS) OVER series AS level
    FROM readings
    WINDOW series AS (PARTITION BY respondent, type_name ORDER BY period, reading_id)
)
SELECT reading_id, respondent, type_name, period, value,
       value - lag(value, 1) OVER series AS value_diff_1,
       value - lag(value, 24) OVER series AS value_diff_24,
       value - lag(value, 168) OVER series AS value_diff_168,
       level / nullif(lag(level, 1) OVER series, 0) - 1 AS value_pct_change_1,
       level / nullif(lag(level, 24) OVER series, 0) - 1 AS value_pct_change_24
FROM padded
WINDOW series AS (PARTITION BY respondent, type_name ORDER BY period, reading_id)
