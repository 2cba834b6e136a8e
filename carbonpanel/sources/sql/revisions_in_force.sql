-- The newest revision of each code and year.
SELECT * FROM co2_revisions
WHERE iso_code IS NOT NULL AND year IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY iso_code, year ORDER BY released_at DESC, revision_id DESC
) = 1
