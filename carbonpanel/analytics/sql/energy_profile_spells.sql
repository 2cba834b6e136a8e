-- The runs of consecutive years in one class.
SELECT country_code, min(reference_year) AS from_year, max(reference_year) AS to_year,
       energy_profile, lag(energy_profile) OVER w AS previous_profile,
       count(*) - count(renewable_energy_pct) AS defaulted_years,
       lead(energy_profile) OVER w IS NULL AS is_current
FROM (
    SELECT *, reference_year - row_number() OVER (
               PARTITION BY country_code, energy_profile ORDER BY reference_year) AS run
    FROM $enriched_years
)
GROUP BY country_code, energy_profile, run
WINDOW w AS (PARTITION BY country_code ORDER BY min(reference_year))
