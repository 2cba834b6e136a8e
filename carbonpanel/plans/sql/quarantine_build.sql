-- The fact table from the plausible, latest and uncontradicted source rows.
WITH latest_co2 AS (
    SELECT DISTINCT * EXCLUDE (fossil) FROM $country_rows
    WHERE (co2 BETWEEN 0 AND 40000) IS NOT FALSE
      AND (oil_co2 BETWEEN 0 AND 10000) IS NOT FALSE
      AND (fossil / nullif(co2, 0) BETWEEN 0 AND 1.1e0) IS NOT FALSE
    QUALIFY _ingested_at = max(_ingested_at) OVER (PARTITION BY iso_code, year)
), latest_indicators AS (
    SELECT DISTINCT * FROM indicators_raw
    WHERE (renewable_energy_pct BETWEEN 0 AND 100) IS NOT FALSE
      AND (electricity_access_pct BETWEEN 0 AND 100) IS NOT FALSE
    QUALIFY _ingested_at = max(_ingested_at) OVER (PARTITION BY country_code, year)
)
FROM (
    WITH co2_raw AS (
        FROM latest_co2 QUALIFY count(*) OVER (PARTITION BY iso_code, year) = 1
    ), indicators_raw AS (
        FROM latest_indicators QUALIFY count(*) OVER (PARTITION BY country_code, year) = 1
    )
    FROM $fct_co2_emissions
)
