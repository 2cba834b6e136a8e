-- Model sizes before and after a new download, when only the fact table is rebuilt.
SELECT model, model = 'fct_co2_emissions' AS rebuilt, earlier.row_count AS rows_before,
       if(earlier.layer != 'marts' OR rebuilt, later.row_count, earlier.row_count) AS rows_after
FROM $model_results AS earlier
JOIN (WITH co2_raw AS MATERIALIZED $co2_full_refresh FROM $model_results) AS later USING (model)
