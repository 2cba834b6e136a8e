-- Each country's fossil shares.
SELECT *, rank() OVER (ORDER BY latest_share DESC) AS dependence_rank
FROM (
    SELECT country_code, count(*) AS years, max(reference_year) AS latest_year,
           sum(fossil) / sum(co2) AS overall_share,
           first(fossil / co2 ORDER BY reference_year) AS first_share,
           last(fossil / co2 ORDER BY reference_year) AS latest_share
    FROM $country_years WHERE co2 > 0 GROUP BY country_code
)
