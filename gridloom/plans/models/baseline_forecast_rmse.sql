-- Held-out errors of the last value, the mean and the last day.
WITH readings AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM fuel_readings
), numbered AS (
    SELECT *, row_number() OVER series AS position,
           count(*) OVER (PARTITION BY respondent, type_name) * 4 // 5 AS n_train
    FROM readings
    WINDOW series AS (PARTITION BY respondent, type_name ORDER BY period, reading_id)
), training AS (
    SELECT respondent, type_name, avg(value) AS mean,
           last(value ORDER BY position) FILTER (value IS NOT NULL) AS last_value,
           list(value ORDER BY position) FILTER (n_train >= 24 AND position > n_train - 24) AS final_day
    FROM numbered
    WHERE position <= n_train
    GROUP BY ALL
), forecasts AS (
    SELECT test.respondent, test.type_name, n_train, value, mean, last_value,
           final_day[(position - n_train - 1) % 24 + 1] AS last_day
    FROM numbered AS test
    LEFT JOIN training
           ON test.respondent = training.respondent AND test.type_name IS NOT DISTINCT FROM training.type_name
    WHERE position > n_train
)
SELECT respondent, type_name, model, n_train, count(value - forecast) AS n_scored,
       sqrt(avg(pow(value - forecast, 2))) AS rmse
FROM forecasts UNPIVOT INCLUDE NULLS (forecast FOR model IN (mean, last_value, last_day))
GROUP BY ALL
