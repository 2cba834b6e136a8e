-- The keys that the built fact table holds more than once, with their source rows.
SELECT country_code, reference_year, populated_rows, emission_rows,
       ifnull(loaded, 0) AS indicator_rows, fact_rows
FROM (
    SELECT country_code, reference_year, count(*) AS fact_rows FROM $fct_co2_emissions GROUP BY ALL
)
JOIN (
    SELECT country_code, reference_year, count(*) FILTER (population > 0) AS populated_rows,
           count(co2_mt) AS emission_rows
    FROM $stg_co2 GROUP BY ALL
) USING (country_code, reference_year)
LEFT JOIN (
    SELECT country_code, reference_year, count(*) AS loaded FROM $stg_indicators GROUP BY ALL
) USING (country_code, reference_year)
WHERE fact_rows > 1
