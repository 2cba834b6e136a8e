-- Each country-year that follows another of its country, with that one's CO2.
WITH years AS $country_years
SELECT later.country_code, later.reference_year, later.co2, earlier.co2 AS previous,
       CASE WHEN earlier.co2 > 0 THEN (later.co2 - earlier.co2) / earlier.co2 END AS change_fraction
FROM years AS later
JOIN years AS earlier
  ON earlier.country_code = later.country_code AND earlier.reference_year = later.reference_year - 1
