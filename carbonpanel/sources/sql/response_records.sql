-- The records with a number, a code and a year, of every answered request.
SELECT response_id, fetch_id, page_no, CAST(position AS INTEGER) AS position, indicator_code,
       record ->> '/countryiso3code' AS country_code,
       record ->> '/country/value' AS country_name,
       TRY_CAST(record ->> '/date' AS BIGINT) AS year,
       TRY_CAST(record ->> '/value' AS DOUBLE) AS value,
       fetched_at
FROM (
    SELECT * EXCLUDE (records), unnest(records) AS record,
           generate_subscripts(records, 1) AS position
    FROM $parsed_responses
)
WHERE json_type(record, '/value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND json_type(record, '/countryiso3code') = 'VARCHAR'
  AND (record ->> '/countryiso3code') != ''
  AND regexp_full_match(record ->> '/date', '[0-9]{4}')
