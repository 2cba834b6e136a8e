-- The raw indicator table after a daily load.
WITH plan AS MATERIALIZED $load_watermark,
     fetched AS MATERIALIZED $fetched_indicators,
     batch AS MATERIALIZED (FROM fetched WHERE year BETWEEN (SELECT from_year FROM plan) AND 2026)
FROM indicators_raw
WHERE (SELECT load_mode FROM plan) != 'full' OR (SELECT count(*) FROM batch) = 0
UNION ALL
FROM batch
