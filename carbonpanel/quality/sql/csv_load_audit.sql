-- Each file's lines by outcome.
SELECT file_name, count(*) AS line_count,
       count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'wrong_width') AS wrong_width,
       count(*) FILTER (outcome = 'bad_value') AS bad_value,
       count(*) FILTER (outcome = 'no_code') AS no_code,
       count(*) FILTER (outcome = 'loaded') AS loaded
FROM $csv_fields
GROUP BY file_name
