WITH usable AS (
    FROM fuel_readings WHERE type_name IS NOT NULL AND isfinite(value)
), finals AS (
    SELECT respondent, type_name, period, last(value ORDER BY fetched_at, reading_id) AS final,
           lead(final) OVER (PARTITION BY respondent, type_name ORDER BY period) AS next_final
    FROM usable GROUP BY respondent, type_name, period
), known AS (
    SELECT respondent, type_name, as_of, period, last(value ORDER BY fetched_at, reading_id) AS value,
           row_number() OVER (PARTITION BY respondent, type_name, as_of ORDER BY period DESC) AS age
    FROM (SELECT DISTINCT respondent, type_name, fetched_at AS as_of FROM usable)
    JOIN usable USING (respondent, type_name)
    WHERE fetched_at <= as_of GROUP BY respondent, type_name, as_of, period
)
SELECT respondent, type_name, as_of, max(period) AS end_period,
       list(value ORDER BY period) FILTER (age <= 24) AS x,
       count(*) FILTER (age <= 24 AND value <> final)::INTEGER AS n_revised,
       if(count(*) >= 168, avg(value) FILTER (age <= 168), NULL) AS value_rolling_mean_168,
       if(min(value) < max(value), (arg_min(value, age) - avg(value)) / stddev_samp(value), NULL) AS value_zscore,
       max(next_final) FILTER (age = 1) AS y
FROM known JOIN finals USING (respondent, type_name, period)
GROUP BY respondent, type_name, as_of HAVING count(*) >= 24
