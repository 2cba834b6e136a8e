-- Each country's rises, falls and longest decline.
WITH steps AS $year_pairs, declines AS (
    SELECT country_code, count(*) AS length
    FROM (
        SELECT country_code, reference_year - row_number() OVER (
                   PARTITION BY country_code ORDER BY reference_year) AS run
        FROM steps WHERE co2 < previous
    )
    GROUP BY country_code, run
)
SELECT c.country_code, count(previous) AS pairs, count(*) FILTER (co2 > previous) AS rises,
       count(*) FILTER (co2 < previous) AS falls, median(change_fraction) AS median_change_fraction,
       (SELECT ifnull(max(length), 0) FROM declines AS d
        WHERE d.country_code = c.country_code) AS longest_decline
FROM (SELECT DISTINCT country_code FROM $country_years) AS c
LEFT JOIN steps USING (country_code)
GROUP BY c.country_code
