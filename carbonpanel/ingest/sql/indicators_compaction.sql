-- One row per code and year, from its latest load.
SELECT country_code, max(country_name) AS country_name, year,
       max(COLUMNS(* EXCLUDE (country_code, country_name, year)))
FROM (
    SELECT *, min(_ingested_at) OVER w AS first_ingested_at, count(*) OVER w AS rows_merged
    FROM indicators_raw
    WHERE country_code IS NOT NULL AND year IS NOT NULL
    WINDOW w AS (PARTITION BY country_code, year)
    QUALIFY _ingested_at = max(_ingested_at) OVER w
)
GROUP BY country_code, year
