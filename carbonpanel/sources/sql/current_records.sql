-- The newest usable record of each observation, and how many different ones it has.
SELECT *, count(DISTINCT record_id) OVER (PARTITION BY indicator_code, country_code, year) AS polls
FROM $usable_records
QUALIFY row_number() OVER (
    PARTITION BY indicator_code, country_code, year ORDER BY fetched_at DESC, record_id DESC
) = 1
