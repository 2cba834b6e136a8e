-- The country-years whose largest fuel differs from the previous one's.
WITH leaders AS (
    SELECT DISTINCT ON (country_code, reference_year) *
    FROM (
        SELECT country_code, reference_year, co2, unnest(['coal', 'oil', 'gas']) AS fuel,
               unnest([coal_co2, oil_co2, gas_co2]) AS amount, unnest([1, 2, 3]) AS precedence
        FROM $country_years
    )
    WHERE amount > 0
    ORDER BY amount DESC, precedence
)
SELECT country_code, reference_year, lag(reference_year) OVER w AS previous_year,
       lag(fuel) OVER w AS from_fuel, fuel AS to_fuel, amount / nullif(co2, 0) AS to_share
FROM leaders
WINDOW w AS (PARTITION BY country_code ORDER BY reference_year)
QUALIFY from_fuel != to_fuel
