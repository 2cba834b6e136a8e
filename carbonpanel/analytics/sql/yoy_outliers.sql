-- The yearly changes with a modified z-score beyond 3.5.
WITH centred AS (
    SELECT country_code, reference_year, change_fraction,
           median(change_fraction) OVER (PARTITION BY reference_year) AS year_median
    FROM $year_pairs
), scaled AS (
    SELECT *, median(abs(change_fraction - year_median)) OVER (PARTITION BY reference_year)
               AS year_mad
    FROM centred
)
SELECT *, (change_fraction - year_median) / (1.4826e0 * year_mad) AS score
FROM scaled
WHERE year_mad > 0 AND abs(score) > 3.5
