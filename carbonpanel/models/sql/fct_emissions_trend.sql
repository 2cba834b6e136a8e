-- Each fact row against the previous one of its country.
SELECT emission_id, country_code, country_name, reference_year, co2_mt,
       co2_mt - lag(co2_mt) OVER w AS co2_yoy_change_mt,
       co2_yoy_change_mt / nullif(lag(co2_mt) OVER w, 0) AS co2_yoy_change_pct,
       fossil_share, fossil_share - lag(fossil_share) OVER w AS fossil_share_yoy_change,
       gdp_per_capita_usd, energy_profile, updated_at
FROM $fct_co2_emissions
WINDOW w AS (
    PARTITION BY country_code
    ORDER BY reference_year, co2_mt, fossil_share NULLS FIRST, gdp_per_capita_usd NULLS FIRST,
             energy_profile, country_name NULLS FIRST
)
