-- Each country's latest populated row.
SELECT iso_code AS country_key, country AS country_name, c.year AS profile_year, population,
       gdp AS gdp_usd, gdp / population AS gdp_per_capita_usd, $energy_class AS energy_profile,
       co2_per_unit_energy, $run_time AS updated_at
FROM (
    SELECT DISTINCT ON (iso_code) * FROM $country_rows
    WHERE population > 0
    ORDER BY year DESC, population DESC, gdp DESC NULLS LAST, co2_per_unit_energy DESC NULLS LAST,
             country DESC NULLS LAST
) AS c
LEFT JOIN $indicators_compaction AS i ON i.country_code = iso_code AND i.year = c.year
