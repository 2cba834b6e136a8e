-- Pearson and Spearman correlations per year. DuckDB gives NaN for a constant side.
WITH ranked AS (
    SELECT reference_year, electricity_access_pct AS access, co2, co2 / population AS per_capita,
           (rank() OVER a + count(*) OVER a) / 2 AS access_rank,
           (rank() OVER b + count(*) OVER b) / 2 AS per_capita_rank
    FROM $enriched_years
    WHERE electricity_access_pct IS NOT NULL
    WINDOW a AS (PARTITION BY reference_year ORDER BY electricity_access_pct),
           b AS (PARTITION BY reference_year ORDER BY co2 / population)
)
SELECT reference_year, count(*) AS countries,
       nullif(corr(access, co2), 'NaN') AS corr_total,
       nullif(corr(access, per_capita), 'NaN') AS corr_per_capita,
       nullif(corr(access_rank, per_capita_rank), 'NaN') AS rank_corr_per_capita
FROM ranked
GROUP BY reference_year
