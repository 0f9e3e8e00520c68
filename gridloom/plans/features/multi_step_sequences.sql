-- Sliding samples of 24 feature rows and the next 24 values.
WITH lagged AS (
    SELECT *, row_number() OVER series AS position,
           lag(value) OVER series AS lag_1, lag(value, 24) OVER series AS lag_24
    FROM (SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM demand_readings)
    WINDOW series AS (PARTITION BY respondent ORDER BY period, demand_id)
), samples AS (
    SELECT respondent, row_number() OVER series - 23 AS sample_no, period AS end_period,
           list([hour(period), isodow(period) - 1, lag_1, lag_24]) OVER (series ROWS 23 PRECEDING) AS x,
           list(value) OVER (series ROWS BETWEEN 1 FOLLOWING AND 24 FOLLOWING) AS y
    FROM lagged
    WHERE value + lag_1 + lag_24 IS NOT NULL
    WINDOW series AS (PARTITION BY respondent ORDER BY position)
)
SELECT * FROM samples WHERE len(x) = 24 AND len(y) = 24
