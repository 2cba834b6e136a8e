-- The rows outside each declared range.
WITH checked (model, column_name, country_code, reference_year, failed_value, low, high) AS (
    SELECT 'stg_co2', 'co2_mt', country_code, reference_year, co2_mt, 0e0, 40000e0 FROM $stg_co2
    UNION ALL
    SELECT 'stg_co2', 'oil_co2_mt', country_code, reference_year, oil_co2_mt, 0, 10000 FROM $stg_co2
    UNION ALL
    SELECT 'stg_indicators', 'renewable_energy_pct', country_code, reference_year,
           renewable_energy_pct, 0, 100
    FROM $stg_indicators
    UNION ALL
    SELECT 'stg_indicators', 'electricity_access_pct', country_code, reference_year,
           electricity_access_pct, 0, 100
    FROM $stg_indicators
    UNION ALL
    SELECT 'int_co2_by_source', 'fossil_share', country_code, reference_year, fossil_share, 0, 1.1e0
    FROM $int_co2_by_source
    UNION ALL
    SELECT 'fct_co2_emissions', 'co2_mt', country_code, reference_year, co2_mt, 0, 40000
    FROM $fct_co2_emissions
)
SELECT * EXCLUDE (low, high),
       CASE WHEN failed_value > high THEN 'above' ELSE 'below' END AS side,
       CASE WHEN failed_value > high THEN high ELSE low END AS bound
FROM checked
WHERE failed_value < low OR failed_value > high
