-- The least-squares line per year. DuckDB gives NaN for a constant side.
SELECT reference_year, count(*) AS countries, avg(x) AS mean_urban_pct, avg(y) AS mean_energy_kgoe,
       nullif(corr(y, x), 'NaN') AS correlation, nullif(regr_slope(y, x), 'NaN') AS slope,
       nullif(regr_intercept(y, x), 'NaN') AS intercept
FROM (SELECT *, urban_population_pct AS x, energy_use_per_capita_kgoe AS y FROM $enriched_years)
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY reference_year
