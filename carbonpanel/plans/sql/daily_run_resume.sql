-- The trend mart of a daily job on an empty warehouse, if the job gets that far.
WITH co2_raw AS MATERIALIZED $co2_full_refresh,
     indicators_raw AS MATERIALIZED $indicators_first_load
FROM $fct_emissions_trend
WHERE (SELECT bool_and(is_reached) FROM $model_results)
