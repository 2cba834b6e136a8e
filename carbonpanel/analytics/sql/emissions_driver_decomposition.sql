-- The logarithmic-mean split of each yearly change.
WITH factors AS (
    SELECT country_code, reference_year, co2, population, gdp / population AS income,
           energy_use_per_capita_kgoe * population / gdp AS energy,
           co2 / (energy_use_per_capita_kgoe * population) AS carbon
    FROM $enriched_years
    WHERE co2 > 0 AND gdp > 0 AND energy_use_per_capita_kgoe > 0
), pairs AS (
    SELECT a, b, if(b.co2 = a.co2, b.co2, (b.co2 - a.co2) / ln(b.co2 / a.co2)) AS log_mean
    FROM factors AS a
    JOIN factors AS b ON b.country_code = a.country_code AND b.reference_year = a.reference_year + 1
)
SELECT b.country_code, b.reference_year, b.co2 - a.co2 AS change_mt,
       log_mean * ln(b.population / a.population) AS population_effect_mt,
       log_mean * ln(b.income / a.income) AS income_effect_mt,
       log_mean * ln(b.energy / a.energy) AS energy_intensity_effect_mt,
       log_mean * ln(b.carbon / a.carbon) AS carbon_intensity_effect_mt
FROM pairs
