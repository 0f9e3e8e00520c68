-- Missing entries per column.
WITH readings AS (
    SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM fuel_readings
), counted (column_name, position, data_type, n_rows, n_missing) AS (
    SELECT 'reading_id', 1, 'bigint', count(*), count(*) - count(reading_id) FROM readings
    UNION ALL SELECT 'fetched_at', 2, 'timestamp_ntz', count(*), count(*) - count(fetched_at) FROM readings
    UNION ALL SELECT 'period', 3, 'timestamp_ntz', count(*), count(*) - count(period) FROM readings
    UNION ALL SELECT 'respondent', 4, 'string', count(*), count(*) - count(respondent) FROM readings
    UNION ALL SELECT 'respondent_name', 5, 'string', count(*), count(*) - count(respondent_name) FROM readings
    UNION ALL SELECT 'fueltype', 6, 'string', count(*), count(*) - count(fueltype) FROM readings
    UNION ALL SELECT 'type_name', 7, 'string', count(*), count(*) - count(type_name) FROM readings
    UNION ALL SELECT 'value', 8, 'double', count(*), count(*) - count(value) FROM readings
    UNION ALL SELECT 'value_units', 9, 'string', count(*), count(*) - count(value_units) FROM readings
)
SELECT *, (sum(n_missing) OVER ())::BIGINT AS total_missing FROM counted
