-- The staged indicator rows.
SELECT * RENAME (year AS reference_year) FROM indicators_raw WHERE country_code IS NOT NULL
