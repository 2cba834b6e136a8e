-- The staged country-years with more than one row.
WITH staged AS (
    SELECT 'stg_co2' AS model, * FROM $stg_co2
    UNION ALL BY NAME
    SELECT 'stg_indicators' AS model, * FROM $stg_indicators
)
FROM (
    SELECT model, country_code, reference_year, count(*) AS row_count,
           count(DISTINCT _ingested_at) AS loads
    FROM staged GROUP BY ALL HAVING count(*) > 1
)
JOIN (
    SELECT model, country_code, reference_year, count(*) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (_ingested_at) FROM staged) GROUP BY ALL
) USING (model, country_code, reference_year)
