-- The summary of an ungated build for the dev target.
SELECT model, 'dev_' || layer AS namespace,
       CASE layer WHEN 'marts' THEN 'table' ELSE 'view' END AS materialization,
       row_count, checks, failed_checks
FROM $model_results
