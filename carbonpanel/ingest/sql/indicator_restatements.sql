-- The indicator values that differ from their key's previous load.
SELECT country_code, year, indicator, _ingested_at AS changed_at,
       lag(_ingested_at) OVER w AS previous_at,
       lag(max(value)) OVER w AS old_value,
       max(value) AS new_value
FROM indicators_raw UNPIVOT INCLUDE NULLS (
    value FOR indicator IN (COLUMNS(* EXCLUDE (country_code, country_name, year, _ingested_at)))
)
WHERE country_code IS NOT NULL AND year IS NOT NULL
GROUP BY country_code, year, indicator, _ingested_at
WINDOW w AS (PARTITION BY country_code, year, indicator ORDER BY _ingested_at)
QUALIFY previous_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
