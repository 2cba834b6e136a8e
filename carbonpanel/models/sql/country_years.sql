-- One row per country and year that has a population and a CO2 figure.
SELECT *, ifnull(coal_co2, 0) + ifnull(oil_co2, 0) + ifnull(gas_co2, 0) AS fossil
FROM (
    SELECT iso_code AS country_code, year AS reference_year,
           max(COLUMNS(* EXCLUDE (iso_code, year, fossil, _ingested_at)))
    FROM $country_rows
    WHERE population > 0 AND co2 IS NOT NULL
    GROUP BY iso_code, year
)
