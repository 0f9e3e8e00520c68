-- Daily errors of forecasting demand by the same hour of the day before.
WITH demand AS (
    SELECT respondent, period, arg_max(value, (fetched_at, demand_id)) AS value
    FROM demand_readings
    WHERE isfinite(value)
    GROUP BY ALL
)
SELECT today.respondent, today.period::DATE AS day, count(*) AS n_scored,
       avg(yesterday.value - today.value) AS bias, sqrt(avg(pow(yesterday.value - today.value, 2))) AS rmse
FROM demand AS today
JOIN demand AS yesterday
  ON yesterday.respondent = today.respondent AND yesterday.period + INTERVAL 24 HOUR = today.period
GROUP BY ALL
