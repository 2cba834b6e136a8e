-- The ranks that merging the revisions would change.
WITH merged AS MATERIALIZED $co2_revisions_merge, earlier AS (
    SELECT *, rank() OVER (PARTITION BY reference_year ORDER BY co2 DESC) AS old_rank
    FROM $country_years
), later AS (
    SELECT *, rank() OVER (PARTITION BY reference_year ORDER BY co2 DESC) AS new_rank
    FROM (WITH co2_raw AS (FROM merged) FROM $country_years)
)
SELECT country_code, reference_year, earlier.co2 AS old_co2_mt, later.co2 AS new_co2_mt,
       old_rank, new_rank, old_rank - new_rank AS places_up
FROM earlier FULL JOIN later USING (country_code, reference_year)
WHERE old_rank IS DISTINCT FROM new_rank OR earlier.co2 != later.co2
