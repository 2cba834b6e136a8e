-- Every year of each series, between its nearest known years.
WITH known AS (FROM $country_years WHERE reference_year <= 2026), calendar AS (
    SELECT country_code, unnest(generate_series(min(reference_year), max(reference_year))) AS year
    FROM known GROUP BY country_code
), placed AS (
    SELECT c.*, a, b,
           ifnull((year - a.reference_year) / nullif(b.reference_year - a.reference_year, 0), 0)
               AS along
    FROM calendar AS c
    ASOF JOIN known AS a ON a.country_code = c.country_code AND year >= a.reference_year
    ASOF JOIN known AS b ON b.country_code = c.country_code AND year <= b.reference_year
)
SELECT country_code, year AS reference_year, a.co2 + (b.co2 - a.co2) * along AS co2_mt,
       a.population + (b.population - a.population) * along AS population, along > 0 AS is_filled
FROM placed
