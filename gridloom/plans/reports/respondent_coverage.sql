-- Each respondent's date bounds and row counts.
SELECT respondent, min(period)::DATE AS first_date, max(period)::DATE AS last_date, count(*) AS n_rows,
       count(DISTINCT period) AS n_periods, count(DISTINCT type_name) AS n_fuels,
       max(rows_in_period) AS max_rows_per_period
FROM (SELECT *, count(*) OVER (PARTITION BY respondent, period) AS rows_in_period FROM fuel_readings)
GROUP BY respondent
