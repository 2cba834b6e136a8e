-- The raw CO2 rows that staging keeps, with their fossil total.
SELECT *, ifnull(coal_co2, 0) + ifnull(oil_co2, 0) + ifnull(gas_co2, 0) AS fossil
FROM co2_raw
WHERE year >= 1990 AND NOT (starts_with(iso_code, 'OWID') AND length(iso_code) > 4)
