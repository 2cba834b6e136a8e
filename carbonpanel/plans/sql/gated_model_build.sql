-- The summary of a gated build.
SELECT layer, position,
       CASE WHEN NOT is_reached THEN 'skipped' WHEN sum(failed_checks) > 0 THEN 'failed'
            ELSE 'passed' END AS status,
       count(*) FILTER (is_reached) AS models_built,
       CAST(if(is_reached, sum(row_count), 0) AS BIGINT) AS row_count,
       CAST(if(is_reached, sum(checks), 0) AS BIGINT) AS checks_run,
       CAST(if(is_reached, sum(failed_checks), 0) AS BIGINT) AS failed_checks,
       CAST(if(is_reached, sum(failures), 0) AS BIGINT) AS failures
FROM $model_results
GROUP BY layer, position, is_reached
