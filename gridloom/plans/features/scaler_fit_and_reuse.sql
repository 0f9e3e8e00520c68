-- Every reading scaled by the statistics of its series' training values.
WITH readings AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM fuel_readings
), numbered AS (
    SELECT *, row_number() OVER series AS position,
           count(*) OVER (PARTITION BY respondent, type_name) * 4 // 5 AS n_train
    FROM readings
    WINDOW series AS (PARTITION BY respondent, type_name ORDER BY period, reading_id)
)
SELECT reading_id, position <= n_train AS is_train, value,
       (value - avg(train) OVER whole) / coalesce(nullif(stddev_pop(train) OVER whole, 0), 1) AS value_standard,
       (value - min(train) OVER whole)
           / coalesce(nullif(max(train) OVER whole - min(train) OVER whole, 0), 1) AS value_minmax
FROM (SELECT *, CASE WHEN position <= n_train THEN value END AS train FROM numbered)
WINDOW whole AS (PARTITION BY respondent, type_name)
