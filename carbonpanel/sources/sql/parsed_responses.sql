-- Each answered request with its page count and records, which are null if it is unreadable.
SELECT * EXCLUDE (body, document),
       TRY_CAST(document ->> '/0/pages' AS DOUBLE) AS pages,
       CASE WHEN json_type(document) = 'ARRAY' AND json_type(document, '/1') = 'ARRAY'
            THEN json_extract(document, '$$[1][*]') END AS records
FROM (SELECT *, TRY_CAST(body AS JSON) AS document FROM indicator_pages WHERE http_status = 200)
