-- The summary of a daily job on an empty warehouse.
WITH co2_raw AS MATERIALIZED $co2_full_refresh,
     indicators_raw AS MATERIALIZED $indicators_first_load
SELECT model AS relation, layer, if(is_reached, 'built', 'skipped') AS status,
       if(is_reached, row_count, NULL) AS row_count,
       if(is_reached, failed_checks, NULL) AS failed_checks,
       if(is_reached, failures, NULL) AS failures
FROM $model_results
UNION ALL SELECT 'co2_raw', 'raw', 'built', count(*), 0, 0 FROM co2_raw
UNION ALL SELECT 'indicators_raw', 'raw', 'built', count(*), 0, 0 FROM indicators_raw
