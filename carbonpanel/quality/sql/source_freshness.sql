-- The age of each raw table's last load.
WITH loads (source_table, last_loaded_at, warn_after_hours, error_after_hours) AS (
    SELECT 'co2_raw', max(_ingested_at), 24, 48 FROM co2_raw
    UNION ALL
    SELECT 'indicators_raw', max(_ingested_at), 365, 730 FROM indicators_raw
), aged AS (
    SELECT *, (epoch_us($run_time) - epoch_us(last_loaded_at)) / 3.6e9 AS age_hours FROM loads
)
SELECT source_table, last_loaded_at, age_hours, warn_after_hours, error_after_hours,
       CASE WHEN age_hours IS NULL OR age_hours > error_after_hours THEN 'error'
            WHEN age_hours > warn_after_hours THEN 'warn' ELSE 'pass' END AS status
FROM aged
