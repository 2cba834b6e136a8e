-- Rows by year and class, before and after a missing renewable share becomes 'unknown'.
WITH profile AS MATERIALIZED $int_countries_profile, shares AS (
    SELECT 'int_countries_profile' AS model, reference_year, renewable_energy_pct FROM profile
    UNION ALL
    SELECT unnest(['fct_co2_emissions', 'fct_emissions_trend', 'fct_country_ranking']),
           reference_year, renewable_energy_pct
    FROM profile JOIN $int_co2_by_source USING (country_code, reference_year)
    UNION ALL
    SELECT 'dim_country', profile_year, renewable_energy_pct
    FROM $dim_country
    LEFT JOIN $indicators_compaction ON country_code = country_key AND year = profile_year
), classed AS (SELECT *, $energy_class AS class FROM shares)
SELECT model, reference_year,
       if(later AND renewable_energy_pct IS NULL, 'unknown', class) AS energy_profile,
       count(*) FILTER (NOT later) AS rows_before, count(*) FILTER (later) AS rows_after
FROM (SELECT *, unnest([false, true]) AS later FROM classed)
GROUP BY ALL
