-- Each source's amount in a country's first and last year.
WITH amounts AS (
    SELECT country_code, reference_year,
           unnest(['coal', 'oil', 'gas', 'other_industry', 'land_use_change', 'unattributed']) AS sector,
           unnest([coal_co2, oil_co2, gas_co2, other_industry_co2, land_use_change_co2,
                   co2 - ifnull(coal_co2, 0) - ifnull(oil_co2, 0) - ifnull(gas_co2, 0)
                       - ifnull(other_industry_co2, 0)]) AS mt,
           min(reference_year) OVER (PARTITION BY country_code) AS from_year,
           max(reference_year) OVER (PARTITION BY country_code) AS to_year
    FROM $country_years
)
SELECT country_code, sector, a.from_year, a.to_year, round(ifnull(a.mt, 0), 6) AS from_mt,
       round(ifnull(b.mt, 0), 6) AS to_mt, round(ifnull(b.mt, 0) - ifnull(a.mt, 0), 6) AS change_mt,
       sector != 'unattributed' AND a.mt IS NOT NULL AND b.mt IS NOT NULL AS both_reported
FROM amounts AS a JOIN amounts AS b USING (country_code, sector)
WHERE a.reference_year = a.from_year AND b.reference_year = b.to_year AND a.from_year < a.to_year
