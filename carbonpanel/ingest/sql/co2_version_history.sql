-- The periods during which each CO2 figure was valid.
WITH events AS (
    FROM (
        SELECT iso_code, year, released_at AS valid_from, revision_id, withdrawn,
               CASE WHEN NOT withdrawn THEN co2 END AS co2
        FROM co2_revisions
        UNION ALL
        SELECT iso_code, year, max(_ingested_at), NULL, false, max(co2)
        FROM co2_raw GROUP BY iso_code, year
    )
    WHERE iso_code IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY iso_code, year, valid_from ORDER BY revision_id DESC NULLS LAST
    ) = 1
), changes AS (
    FROM events
    WINDOW w AS (PARTITION BY iso_code, year ORDER BY valid_from)
    QUALIFY withdrawn IS DISTINCT FROM lag(withdrawn) OVER w OR co2 IS DISTINCT FROM lag(co2) OVER w
), periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY iso_code, year ORDER BY valid_from) AS valid_to
    FROM changes
)
SELECT iso_code, year,
       row_number() OVER (PARTITION BY iso_code, year ORDER BY valid_from) AS version,
       co2, valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods
WHERE NOT withdrawn
