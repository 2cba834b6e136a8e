-- The values that differ between the raw table and the download.
WITH sides AS (
    SELECT false AS is_new, * FROM co2_raw
    UNION ALL BY NAME
    SELECT true AS is_new, * EXCLUDE (cement_co2, source_note) FROM $co2_full_refresh
), cells AS (
    FROM sides UNPIVOT INCLUDE NULLS (
        value FOR measure IN (COLUMNS(* EXCLUDE (is_new, country, iso_code, year, _ingested_at)))
    )
)
SELECT iso_code, year, measure,
       CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'revised'
            ELSE 'removed' END AS change_kind,
       max(value) FILTER (NOT is_new) AS old_value,
       max(value) FILTER (is_new) AS new_value
FROM cells
WHERE iso_code IS NOT NULL AND year IS NOT NULL
GROUP BY iso_code, year, measure
HAVING old_value IS DISTINCT FROM new_value
