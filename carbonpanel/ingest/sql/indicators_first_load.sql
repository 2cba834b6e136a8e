-- The raw indicator table after its first load.
FROM $fetched_indicators WHERE year BETWEEN 1990 AND 2026
