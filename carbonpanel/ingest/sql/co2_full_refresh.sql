-- The raw CO2 table after loading the download.
SELECT * EXCLUDE (line_id) FROM $csv_rows
