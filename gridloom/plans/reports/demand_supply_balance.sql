-- Total output beside demand.
WITH latest AS (
    SELECT respondent, type_name, period, arg_max(value, (fetched_at, reading_id)) AS value
    FROM fuel_readings
    WHERE type_name IS NOT NULL AND isfinite(value)
    GROUP BY ALL
), demand AS (
    SELECT respondent, period, arg_max(value, (fetched_at, demand_id)) AS value
    FROM demand_readings
    WHERE isfinite(value)
    GROUP BY ALL
), supply AS (
    SELECT respondent, period, sum(value) AS total_generation FROM latest GROUP BY ALL
)
SELECT respondent, period, total_generation, value AS demand, total_generation - value AS surplus,
       100 * total_generation / nullif(value, 0) AS covered_percentage
FROM supply FULL JOIN demand USING (respondent, period)
