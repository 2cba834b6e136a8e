-- How each fetch ended.
WITH reading AS (
    SELECT fetch_id, bool_or(is_read AND is_last) AS is_complete,
           bool_or(is_reached AND NOT is_read) AS met_bad_page,
           count(*) FILTER (is_read) AS pages, sum(record_count) FILTER (is_read) AS records,
           count(*) FILTER (NOT is_read) AS unread
    FROM $walked_pages
    GROUP BY fetch_id
)
SELECT fetch_id,
       CASE WHEN is_complete THEN 'complete' WHEN met_bad_page THEN 'bad_page'
            ELSE 'missing_page' END AS end_reason,
       count(*) AS responses, count(*) FILTER (http_status != 200) AS failed_responses,
       ifnull(pages, 0) AS pages_read, CAST(ifnull(records, 0) AS BIGINT) AS records_read,
       ifnull(unread, 0) AS unread_pages
FROM indicator_pages LEFT JOIN reading USING (fetch_id)
GROUP BY ALL
