-- The published panel.
SELECT country_code, country AS country_name, reference_year, population, gdp AS gdp_usd,
       gdp / population AS gdp_per_capita_usd, co2 AS co2_mt,
       co2 / population * 1e6 AS co2_per_capita_t, COLUMNS('_(pct|kgoe)'),
       rows_merged IS NOT NULL AS has_indicators, energy_profile
FROM $enriched_years
