-- The usable records on the pages that are read.
SELECT * EXCLUDE (response_id, fetched_at)
FROM $response_records
WHERE response_id IN (SELECT response_id FROM $walked_pages WHERE is_read)
