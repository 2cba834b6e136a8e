-- The CO2 codes whose unmatched years have indicators under another spelling.
SELECT iso_code AS country_code, upper(trim(iso_code, ' ')) AS plain_code,
       count(*) AS unmatched_years, count(*) FILTER (is_recoverable) AS recoverable_years
FROM (
    SELECT DISTINCT iso_code, year, EXISTS (
        FROM indicators_raw AS i
        WHERE i.year = c.year AND upper(trim(i.country_code, ' ')) = upper(trim(iso_code, ' '))
    ) AS is_recoverable
    FROM $country_rows AS c
    WHERE NOT EXISTS (FROM indicators_raw AS i WHERE i.year = c.year AND i.country_code = iso_code)
)
GROUP BY iso_code
HAVING recoverable_years > 0
