-- Each CSV line as a list of fields, with the outcome that a load gives it.
WITH split AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS tokens
    FROM co2_csv_lines
), unquoted AS (
    SELECT *,
           [CASE WHEN f NOT IN ('', 'NaN', 'NA') THEN f END
            FOR f IN [CASE WHEN t LIKE '"%"' THEN replace(t[2:-2], '""', '"') ELSE t END
                      FOR t IN tokens]] AS fields,
           len([t FOR t IN tokens IF regexp_full_match(t, '"(?:[^"]|"")*')]) > 0 AS is_cut
    FROM split
), classed AS (
    SELECT *,
           [CASE WHEN f IS NULL THEN 'null'
                 WHEN regexp_full_match(f, '[+-]?[0-9]+') AND TRY_CAST(f AS BIGINT) IS NOT NULL
                     THEN 'integer'
                 WHEN regexp_full_match(f, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                      AND isfinite(TRY_CAST(f AS DOUBLE)) THEN 'decimal'
                 ELSE 'text' END
            FOR f IN fields] AS kinds
    FROM unquoted
)
SELECT line_id, file_name, fields, kinds,
       CASE WHEN coalesce(line, '') IN ('', $csv_header) THEN 'skipped'
            WHEN len(fields) != 20 OR is_cut THEN 'wrong_width'
            WHEN kinds[3] NOT IN ('null', 'integer') OR list_contains(kinds[4:19], 'text')
                THEN 'bad_value'
            WHEN fields[2] IS NULL THEN 'no_code'
            ELSE 'loaded' END AS outcome
FROM classed
