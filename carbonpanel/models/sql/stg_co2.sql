-- The staged CO2 rows.
SELECT iso_code AS country_code, country AS country_name, year AS reference_year, population,
       gdp AS gdp_usd, co2 AS co2_mt, co2_per_capita AS co2_per_capita_t, co2_per_gdp,
       COLUMNS('^(coal|oil|gas|land_use_change|other_industry|consumption)_co2$$') AS '\0_mt',
       consumption_co2_per_capita AS consumption_co2_per_capita_t, trade_co2 AS trade_co2_mt,
       share_global_co2 AS share_global_co2_pct, co2_per_unit_energy, _ingested_at
FROM $country_rows
