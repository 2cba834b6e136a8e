-- The typed rows of the CSV lines that get loaded.
SELECT line_id, fields[1] AS country, fields[2] AS iso_code, TRY_CAST(fields[3] AS BIGINT) AS year,
       n[4] AS population, n[5] AS gdp, n[6] AS co2, n[7] AS co2_per_capita, n[8] AS co2_per_gdp,
       n[9] AS coal_co2, n[10] AS oil_co2, n[11] AS gas_co2, n[12] AS land_use_change_co2,
       n[13] AS other_industry_co2, n[14] AS consumption_co2, n[15] AS consumption_co2_per_capita,
       n[16] AS trade_co2, n[17] AS share_global_co2, n[18] AS co2_per_unit_energy,
       n[19] AS cement_co2, fields[20] AS source_note, $run_time AS _ingested_at
FROM (SELECT *, [TRY_CAST(f AS DOUBLE) FOR f IN fields] AS n FROM $csv_fields)
WHERE outcome = 'loaded'
