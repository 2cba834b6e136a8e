-- Each fact row's three ranks within its year.
SELECT country_code, country_name, reference_year, co2_mt, gdp_per_capita_usd, fossil_share,
       energy_profile,
       rank() OVER (y ORDER BY co2_mt DESC) AS co2_rank,
       rank() OVER (y ORDER BY co2_mt / population DESC) AS co2_per_capita_rank,
       rank() OVER (y ORDER BY fossil_share DESC NULLS LAST) AS fossil_rank,
       population, updated_at
FROM $fct_co2_emissions
WINDOW y AS (PARTITION BY reference_year)
