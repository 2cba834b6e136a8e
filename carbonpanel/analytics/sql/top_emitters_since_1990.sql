-- Each year's ten largest emitters against 1990.
WITH ranked AS (
    SELECT country_code, reference_year,
           rank() OVER (PARTITION BY reference_year ORDER BY co2 DESC) AS co2_rank, co2 AS co2_mt
    FROM $country_years
)
SELECT leader.*, base.co2_mt AS co2_1990_mt, base.co2_rank AS rank_1990,
       leader.co2_mt - base.co2_mt AS change_mt,
       change_mt / nullif(base.co2_mt, 0) AS change_fraction
FROM ranked AS leader
LEFT JOIN ranked AS base ON base.country_code = leader.country_code AND base.reference_year = 1990
WHERE leader.co2_rank <= 10
