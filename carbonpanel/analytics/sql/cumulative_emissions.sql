-- Each country-year against all of the country's years up to it.
WITH series AS (
    SELECT iso_code, year, max(co2) AS co2 FROM co2_raw
    WHERE co2 >= 0 AND NOT (starts_with(iso_code, 'OWID') AND length(iso_code) > 4)
    GROUP BY iso_code, year
)
SELECT this.iso_code AS country_code, this.year AS reference_year, this.co2 AS co2_mt,
       sum(past.co2 ORDER BY past.year) AS cumulative_mt,
       avg(past.co2 ORDER BY past.year) FILTER (past.year > this.year - 5) AS five_year_mean_mt,
       count(*) FILTER (past.year > this.year - 5) AS years_in_mean,
       max(past.co2) AS peak_mt, first(past.year ORDER BY past.co2 DESC, past.year) AS peak_year,
       (peak_mt - this.co2) / nullif(peak_mt, 0) AS below_peak_fraction
FROM series AS this
JOIN series AS past ON past.iso_code = this.iso_code AND past.year <= this.year
GROUP BY this.iso_code, this.year, this.co2
