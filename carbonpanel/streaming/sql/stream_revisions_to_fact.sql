-- The fact rows of the revisions in force.
SELECT md5(iso_code || '-' || r.year) AS emission_id, iso_code AS country_code,
       r.year AS reference_year, revision_id, co2 AS co2_mt, gdp / population AS gdp_per_capita_usd,
       fossil / nullif(co2, 0) AS fossil_share, $energy_class AS energy_profile
FROM (WITH co2_raw AS $revisions_in_force FROM $country_rows) AS r
LEFT JOIN $indicators_compaction AS i ON i.country_code = iso_code AND i.year = r.year
WHERE NOT withdrawn AND population > 0 AND co2 IS NOT NULL
