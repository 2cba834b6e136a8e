-- Totals by year and energy class, with subtotals.
SELECT ifnull(CAST(reference_year AS VARCHAR), 'all') AS period,
       ifnull(energy_profile, 'all') AS energy_profile,
       count(*) AS country_years, count(DISTINCT country_code) AS countries, sum(co2) AS co2_mt,
       sum(fossil) AS fossil_co2_mt, sum(co2) / sum(population) * 1e6 AS co2_per_capita_t
FROM $enriched_years
GROUP BY CUBE (reference_year, energy_profile)
HAVING count(*) > 0
