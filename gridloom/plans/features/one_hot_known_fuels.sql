-- Fuel flags against the fixed fuel list.
WITH vocabulary AS (
    SELECT coalesce(list(DISTINCT type_name ORDER BY type_name), []) AS labels
    FROM fuel_types
    WHERE type_name IS NOT NULL
)
SELECT reading_id, type_name,
       [label IS NOT DISTINCT FROM type_name FOR label IN labels] AS fuel_flags,
       list_contains(fuel_flags, true) AS is_known
FROM (SELECT *, (SELECT labels FROM vocabulary) AS labels FROM fuel_readings)
