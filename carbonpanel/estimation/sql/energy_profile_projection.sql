-- Thirty steps of the Markov chain of energy classes.
WITH RECURSIVE classed AS MATERIALIZED (
    FROM $enriched_years WHERE renewable_energy_pct IS NOT NULL
), classes AS (
    SELECT unnest(['high_renewable', 'transitioning', 'fossil_dependent']) AS name
), moves AS (
    SELECT a.energy_profile AS origin, b.energy_profile AS destination
    FROM classed AS a
    JOIN classed AS b ON b.country_code = a.country_code AND b.reference_year = a.reference_year + 1
), chances AS MATERIALIZED (
    SELECT a.name AS origin, b.name AS destination,
           ifnull((SELECT avg(CAST(destination = b.name AS INTEGER)) FROM moves
                   WHERE origin = a.name), CAST(a.name = b.name AS INTEGER)) AS chance
    FROM classes AS a, classes AS b
), latest AS (
    SELECT arg_max(energy_profile, reference_year) AS profile FROM classed GROUP BY country_code
), chain (years_ahead, energy_profile, expected_countries) AS (
    SELECT 0, name, CAST((SELECT count(*) FROM latest WHERE profile = name) AS DOUBLE) FROM classes
    UNION ALL
    SELECT years_ahead + 1, destination, sum(expected_countries * chance)
    FROM chain JOIN chances ON origin = energy_profile
    WHERE years_ahead < 30
    GROUP BY years_ahead, destination
)
FROM chain
