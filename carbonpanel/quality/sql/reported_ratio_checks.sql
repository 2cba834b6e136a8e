-- The published measures that disagree with their row's totals.
WITH staged AS $country_rows,
compared (country_code, reference_year, measure, reported, recomputed) AS (
    SELECT iso_code, year, 'co2_per_capita', co2_per_capita, co2 * 1e6 / population
    FROM staged WHERE population > 0
    UNION ALL
    SELECT iso_code, year, 'co2_per_gdp', co2_per_gdp, co2 * 1e9 / gdp FROM staged WHERE gdp > 0
    UNION ALL
    SELECT iso_code, year, 'trade_co2', trade_co2, consumption_co2 - co2 FROM staged
)
FROM compared WHERE abs(reported - recomputed) > 2e-3 + 1e-2 * abs(recomputed)
