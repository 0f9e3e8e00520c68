-- The newest demand row per respondent and period.
SELECT respondent, period, demand_id, fetched_at, CASE WHEN isfinite(value) THEN value END AS value,
       count(DISTINCT demand_id) OVER same AS n_versions
FROM demand_readings
WINDOW same AS (PARTITION BY respondent, period)
QUALIFY row_number() OVER (same ORDER BY fetched_at DESC, demand_id DESC) = 1
