-- All 25 declared checks, with their model's layer and size.
WITH models (position, layer, model, required, keyed, bounded) AS (VALUES
    (1, 'staging', 'stg_co2', ['country_code', 'reference_year'], [], ['co2_mt', 'oil_co2_mt']),
    (1, 'staging', 'stg_indicators', ['country_code', 'reference_year'], [],
     ['renewable_energy_pct', 'electricity_access_pct']),
    (2, 'intermediate', 'int_co2_by_source', ['country_code', 'reference_year'], [],
     ['fossil_share']),
    (2, 'intermediate', 'int_countries_profile', ['country_code', 'reference_year'], [], []),
    (3, 'marts', 'fct_co2_emissions', ['emission_id', 'country_code', 'reference_year'],
     ['emission_id'], ['co2_mt']),
    (3, 'marts', 'fct_emissions_trend', ['emission_id', 'country_code'], ['emission_id'], []),
    (3, 'marts', 'fct_country_ranking', ['country_code', 'reference_year'], [], []),
    (3, 'marts', 'dim_country', ['country_key'], ['country_key'], [])
), declared AS (
    SELECT model, unnest(required) AS column_name, 'not_null' AS check_name FROM models
    UNION ALL SELECT model, unnest(keyed), 'unique' FROM models
    UNION ALL SELECT model, unnest(bounded), 'accepted_range' FROM models
), keys AS MATERIALIZED (
    SELECT CAST(COLUMNS(*) AS VARCHAR) FROM $model_keys
), cells AS (
    FROM keys UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (model))))
), faults (model, column_name, check_name) AS (
    SELECT model, column_name, 'not_null' FROM cells WHERE value IS NULL
    UNION ALL
    SELECT model, column_name, 'unique' FROM cells
    GROUP BY model, column_name, value HAVING count(value) > 1
    UNION ALL
    SELECT model, column_name, 'accepted_range' FROM $range_failure_rows
)
SELECT position, layer, model, column_name, check_name,
       ifnull(faulty, 0) AS failures, faulty IS NULL AS passed, ifnull(size, 0) AS row_count
FROM declared
JOIN models USING (model)
LEFT JOIN (SELECT *, count(*) AS faulty FROM faults GROUP BY ALL)
    USING (model, column_name, check_name)
LEFT JOIN (SELECT model, count(*) AS size FROM keys GROUP BY model) USING (model)
