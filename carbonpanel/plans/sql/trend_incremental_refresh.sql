-- The trend mart built afresh from the merged table. Unrevised countries date from the day before.
WITH merged AS MATERIALIZED $co2_revisions_merge
SELECT * REPLACE (
    if(country_code IN (SELECT iso_code FROM $revisions_in_force),
       updated_at, updated_at - INTERVAL 24 HOUR) AS updated_at
)
FROM (WITH co2_raw AS (FROM merged) FROM $fct_emissions_trend)
