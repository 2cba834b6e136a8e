-- The years that each code has in either source.
SELECT country_code,
       CASE WHEN count(in_co2) = 0 THEN 'indicators_only'
            WHEN count(in_indicators) = 0 THEN 'co2_only' ELSE 'both' END AS presence,
       count(in_co2) AS co2_years, count(in_indicators) AS indicator_years,
       count(in_co2 + in_indicators) AS shared_years,
       min(year) FILTER (in_indicators IS NULL) AS first_unmatched_year
FROM (SELECT DISTINCT iso_code AS country_code, year, 1 AS in_co2 FROM $country_rows)
FULL JOIN (SELECT country_code, year, 1 AS in_indicators FROM $indicators_compaction)
    USING (country_code, year)
GROUP BY country_code
