-- The extent of the landed tables, of their staging views, and of two fresh loads.
WITH keys AS (
    SELECT 1 AS n, iso_code AS code, year, _ingested_at FROM co2_raw
    UNION ALL SELECT 2, country_code, year, _ingested_at FROM indicators_raw
    UNION ALL SELECT 3, country_code, reference_year, _ingested_at FROM $stg_co2
    UNION ALL SELECT 4, country_code, reference_year, _ingested_at FROM $stg_indicators
    UNION ALL SELECT 5, iso_code, year, _ingested_at FROM $co2_full_refresh
    UNION ALL SELECT 6, country_code, year, _ingested_at FROM $indicators_first_load
)
SELECT role, relation, count(keys.n) AS row_count, count(DISTINCT code) AS countries,
       min(year) AS first_year, max(year) AS last_year, max(_ingested_at) AS last_loaded_at
FROM (VALUES (1, 'live', 'co2_raw'), (2, 'live', 'indicators_raw'), (3, 'live', 'stg_co2'),
             (4, 'live', 'stg_indicators'), (5, 'trial', 'co2_raw'), (6, 'trial', 'indicators_raw')
) AS relations(n, role, relation)
LEFT JOIN keys USING (n)
GROUP BY role, relation
