-- Each observation's newest record.
SELECT indicator_code, country_code, year, value, fetched_at, record_id, polls FROM $current_records
