-- Each country-year with the latest share of its last six years.
SELECT DISTINCT ON (c.country_code, reference_year)
       c.country_code, reference_year, year AS source_year, renewable_energy_pct,
       if(year IS NULL, 'unknown', $energy_class) AS energy_profile
FROM $country_years AS c
LEFT JOIN (FROM $indicators_compaction WHERE renewable_energy_pct IS NOT NULL) AS i
       ON i.country_code = c.country_code AND year BETWEEN reference_year - 5 AND reference_year
ORDER BY year DESC
