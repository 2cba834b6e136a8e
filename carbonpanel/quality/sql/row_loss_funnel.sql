-- The raw CO2 rows by the first filter that drops them.
SELECT CASE WHEN iso_code IS NULL THEN 'no_code'
            WHEN starts_with(iso_code, 'OWID') AND length(iso_code) > 4 THEN 'aggregate_code'
            WHEN year IS NULL THEN 'no_year'
            WHEN year < 1990 THEN 'before_1990'
            WHEN (population > 0) IS NOT TRUE THEN 'no_population'
            WHEN co2 IS NULL THEN 'no_co2'
            ELSE 'kept' END AS outcome,
       count(*) AS row_count, count(DISTINCT iso_code) AS countries, sum(co2) AS co2_mt,
       count(*) / (SELECT count(*) FROM co2_raw) AS row_share
FROM co2_raw
GROUP BY outcome
