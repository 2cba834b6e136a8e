-- Each year's ten largest emitters per head.
SELECT country_code, reference_year,
       rank() OVER (y ORDER BY co2 / population DESC) AS per_capita_rank,
       co2 / population * 1e6 AS co2_per_capita_t,
       sum(co2) OVER y / sum(population) OVER y * 1e6 AS world_per_capita_t,
       co2_per_capita_t / nullif(world_per_capita_t, 0) AS times_world
FROM $country_years
WINDOW y AS (PARTITION BY reference_year)
QUALIFY per_capita_rank <= 10
