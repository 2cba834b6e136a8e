-- Each year's ten highest renewable shares.
SELECT country_code, reference_year,
       rank() OVER (y ORDER BY renewable_energy_pct DESC) AS renewable_rank,
       renewable_energy_pct, renewable_electricity_pct, co2 AS co2_mt,
       count(*) OVER y AS countries_ranked
FROM $enriched_years
WHERE renewable_energy_pct BETWEEN 0 AND 100
WINDOW y AS (PARTITION BY reference_year)
QUALIFY renewable_rank <= 10
