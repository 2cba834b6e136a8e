-- The ranking mart after both loads.
WITH loaded AS MATERIALIZED $indicators_incremental_load
FROM (
    WITH co2_raw AS MATERIALIZED $co2_full_refresh, indicators_raw AS (FROM loaded)
    FROM $fct_country_ranking
)
