-- Each CSV column's fields by kind.
WITH header AS (
    SELECT unnest(string_split($csv_header, ',')) AS column_name, unnest(range(1, 21)) AS position
), cells AS (
    SELECT unnest(kinds) AS kind, unnest(range(1, 21)) AS position
    FROM $csv_fields WHERE outcome NOT IN ('skipped', 'wrong_width')
)
SELECT column_name, CAST(position AS INTEGER) AS position,
       count(*) FILTER (kind = 'null') AS null_fields,
       count(*) FILTER (kind = 'integer') AS integer_fields,
       count(*) FILTER (kind = 'decimal') AS decimal_fields,
       count(*) FILTER (kind = 'text') AS text_fields,
       CASE WHEN text_fields > 0 THEN 'string'
            WHEN integer_fields > 0 AND decimal_fields = 0 THEN 'bigint'
            ELSE 'double' END AS inferred_type,
       replace(lower(column_type), 'varchar', 'string') AS landed_type
FROM header
LEFT JOIN cells USING (position)
LEFT JOIN (DESCRIBE co2_raw) USING (column_name)
GROUP BY column_name, position, column_type
