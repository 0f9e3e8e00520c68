-- Faulty readings with all their reasons.
WITH checked AS (
    SELECT reading_id, respondent, type_name, period, [
               CASE WHEN type_name IS NULL THEN 'missing_label' END,
               CASE WHEN type_name IS NOT NULL AND type_name NOT IN (SELECT type_name FROM fuel_types)
                    THEN 'unknown_label' END,
               CASE WHEN value IS NULL THEN 'missing_value' END,
               CASE WHEN NOT isfinite(value) THEN 'non_finite_value' END,
               CASE WHEN type_name IS NOT NULL AND reading_id < max(reading_id) OVER same
                    THEN 'repeated_in_snapshot' END
           ] AS faults
    FROM fuel_readings
    WINDOW same AS (PARTITION BY respondent, fetched_at, period, type_name)
)
SELECT * EXCLUDE (faults), [fault FOR fault IN faults IF fault IS NOT NULL] AS reasons
FROM checked
WHERE list_count(faults) > 0
