-- Inequality from the Lorenz curve: the Gini coefficient is 1 minus twice the area under it.
WITH curve AS (
    SELECT reference_year, population / sum(population) OVER y AS width,
           co2 / nullif(sum(co2) OVER y, 0) AS height,
           sum(population) OVER up / sum(population) OVER y AS people,
           sum(co2) OVER up / nullif(sum(co2) OVER y, 0) AS emitted
    FROM $country_years
    WHERE co2 >= 0
    WINDOW y AS (PARTITION BY reference_year),
           up AS (PARTITION BY reference_year ORDER BY co2 / population, country_code)
)
SELECT reference_year, count(*) AS countries, 1 - sum(width * (2 * emitted - height)) AS gini,
       sum(height * least(width, greatest(0, people - 0.9)) / width) AS top_tenth_share,
       1 - sum(height * least(width, greatest(0, people - 0.5)) / width) AS bottom_half_share
FROM curve
GROUP BY reference_year
