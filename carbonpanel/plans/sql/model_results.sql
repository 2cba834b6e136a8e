-- Each model's size and check results, and whether a gated build would reach its layer.
WITH results AS MATERIALIZED $check_results
SELECT position, layer, model, row_count, count(*) AS checks,
       count(*) FILTER (NOT passed) AS failed_checks, CAST(sum(failures) AS BIGINT) AS failures,
       position <= (SELECT ifnull(min(position), 3) FROM results WHERE NOT passed) AS is_reached
FROM results
GROUP BY position, layer, model, row_count
