-- Growth of GDP and CO2 per country and decade.
SELECT country_code, reference_year // 10 * 10 AS decade,
       min(reference_year) AS from_year, max(reference_year) AS to_year,
       last(gdp ORDER BY reference_year) / first(gdp ORDER BY reference_year) - 1 AS gdp_growth,
       last(co2 ORDER BY reference_year) / first(co2 ORDER BY reference_year) - 1 AS co2_growth,
       CASE WHEN gdp_growth <= 0 THEN 'no_growth' WHEN co2_growth < 0 THEN 'absolute'
            WHEN co2_growth < gdp_growth THEN 'relative' ELSE 'coupled' END AS decoupling
FROM $country_years
WHERE co2 > 0 AND gdp > 0
GROUP BY country_code, decade
HAVING count(*) >= 2
