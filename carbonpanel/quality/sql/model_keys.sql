-- The key columns of every row of every model.
SELECT 'stg_co2' AS model, country_code, reference_year FROM $stg_co2
UNION ALL BY NAME
SELECT 'stg_indicators' AS model, country_code, reference_year FROM $stg_indicators
UNION ALL BY NAME
SELECT 'int_co2_by_source' AS model, country_code, reference_year FROM $int_co2_by_source
UNION ALL BY NAME
SELECT 'int_countries_profile' AS model, country_code, reference_year FROM $int_countries_profile
UNION ALL BY NAME
SELECT unnest(['fct_co2_emissions', 'fct_emissions_trend', 'fct_country_ranking']) AS model,
       country_code, reference_year, emission_id
FROM $fct_co2_emissions
UNION ALL BY NAME
SELECT 'dim_country' AS model, country_key FROM $dim_country
