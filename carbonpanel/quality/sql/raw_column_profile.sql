-- Statistics of every measure of the raw tables. A row that does not count keeps empty ones listed.
WITH cells AS (
    SELECT 'co2_raw' AS source_table, column_name, value, _ingested_at
    FROM (FROM co2_raw UNION ALL BY NAME SELECT NULL AS year) UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (country, iso_code, year, _ingested_at)))
    )
    UNION ALL
    SELECT 'indicators_raw', column_name, value, _ingested_at
    FROM (FROM indicators_raw UNION ALL BY NAME SELECT NULL AS year) UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS('_(pct|kgoe)'))
    )
)
SELECT source_table, column_name, count(_ingested_at) AS row_count,
       count(_ingested_at) - count(value) AS null_count,
       count(*) FILTER (value < 0) AS negative_count, count(DISTINCT value) AS distinct_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value
FROM cells
GROUP BY source_table, column_name
