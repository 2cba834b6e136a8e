-- The usable records of every answered request.
SELECT * EXCLUDE (fetch_id, page_no) FROM $response_records WHERE length(country_code) = 3
