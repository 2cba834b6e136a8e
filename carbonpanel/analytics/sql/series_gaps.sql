-- The missing years between neighbouring country-years.
SELECT country_code, reference_year + 1 AS gap_from, lead(reference_year) OVER w - 1 AS gap_to,
       gap_to - reference_year AS missing_years,
       co2 AS co2_before_mt, lead(co2) OVER w AS co2_after_mt
FROM $country_years
WINDOW w AS (PARTITION BY country_code ORDER BY reference_year)
QUALIFY missing_years > 0
