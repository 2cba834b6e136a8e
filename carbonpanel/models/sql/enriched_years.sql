-- The country-years with the indicators of their latest load.
SELECT c.*, i.* EXCLUDE (country_code, country_name, year), $energy_class AS energy_profile
FROM $country_years AS c
LEFT JOIN $indicators_compaction AS i ON i.country_code = c.country_code AND year = reference_year
