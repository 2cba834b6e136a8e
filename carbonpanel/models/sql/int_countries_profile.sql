-- The populated raw CO2 rows, once for each of their indicator rows.
SELECT iso_code AS country_code, country AS country_name, c.year AS reference_year, population,
       gdp AS gdp_usd, gdp / population AS gdp_per_capita_usd, co2_per_unit_energy,
       i.* EXCLUDE (country_code, country_name, year, _ingested_at),
       $energy_class AS energy_profile
FROM $country_rows AS c
LEFT JOIN indicators_raw AS i ON i.country_code = iso_code AND i.year = c.year
WHERE population > 0
