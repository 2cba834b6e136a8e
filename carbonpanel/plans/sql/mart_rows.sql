-- The rows of all four marts, each as a map from its columns' names to their values as text.
SELECT mart, country_code, reference_year,
       replace(content, ':-0.0,', ':0.0,')::JSON::MAP(VARCHAR, VARCHAR) AS content
FROM (
    SELECT 'fct_co2_emissions' AS mart, country_code, reference_year, to_json(m) AS content
    FROM $fct_co2_emissions AS m
    UNION ALL
    SELECT 'fct_emissions_trend', country_code, reference_year, to_json(m)
    FROM $fct_emissions_trend AS m
    UNION ALL
    SELECT 'fct_country_ranking', country_code, reference_year, to_json(m)
    FROM $fct_country_ranking AS m
    UNION ALL
    SELECT 'dim_country', country_key, profile_year, to_json(m) FROM $dim_country AS m
)
