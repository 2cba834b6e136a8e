-- The part of each year's panel for which each indicator has a value.
SELECT reference_year, indicator, count(*) AS countries, count(value) AS countries_covered,
       ifnull(sum(population) FILTER (value IS NOT NULL), 0) / sum(population) AS population_share,
       ifnull(sum(co2) FILTER (value IS NOT NULL), 0) / nullif(sum(co2), 0) AS co2_share
FROM $enriched_years UNPIVOT INCLUDE NULLS (value FOR indicator IN (COLUMNS('_(pct|kgoe)')))
GROUP BY reference_year, indicator
