-- The raw indicator table after reloading 2015 to 2021.
WITH batch AS (FROM $fetched_indicators WHERE year BETWEEN 2015 AND 2021)
FROM indicators_raw ANTI JOIN batch USING (year)
UNION ALL
FROM batch
