-- The first answer to each page, and whether a reader going up from page 1 reaches and reads it.
WITH answers AS (
    SELECT fetch_id, page_no, response_id, coalesce(len(records), 0) AS record_count,
           coalesce(page_no >= pages, false) AS is_last
    FROM $parsed_responses
    QUALIFY response_id = min(response_id) OVER (PARTITION BY fetch_id, page_no)
)
SELECT *,
       page_no - 1 = count(*) FILTER (page_no >= 1 AND record_count > 0 AND NOT is_last) OVER (
           PARTITION BY fetch_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS is_reached,
       is_reached AND record_count > 0 AS is_read
FROM answers
