-- The first 80% of each series train.
WITH readings AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM fuel_readings
), numbered AS (
    SELECT *, row_number() OVER series AS position,
           count(*) OVER (PARTITION BY respondent, type_name) * 4 // 5 AS n_train
    FROM readings
    WINDOW series AS (PARTITION BY respondent, type_name ORDER BY period, reading_id)
)
SELECT reading_id, respondent, type_name, period, value, position,
       CASE WHEN position <= n_train THEN 'train' ELSE 'test' END AS split
FROM numbered
