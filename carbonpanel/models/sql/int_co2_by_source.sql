-- Emissions by source, from the raw rows.
SELECT iso_code AS country_code, country AS country_name, year AS reference_year, co2 AS co2_mt,
       COLUMNS('^(coal|oil|gas|land_use_change|other_industry)_co2') AS '\0_mt',
       COLUMNS('^(coal|oil|gas|land_use)(_change)?_co2') / nullif(co2, 0) AS '\1_share',
       fossil AS fossil_co2_mt, fossil / nullif(co2, 0) AS fossil_share,
       ifnull(consumption_co2, 0) - co2 AS emissions_trade_gap_mt
FROM $country_rows
WHERE co2 IS NOT NULL
