-- The raw CO2 table after merging the revisions in force.
WITH in_force AS $revisions_in_force
SELECT * FROM co2_raw ANTI JOIN in_force USING (iso_code, year)
UNION ALL BY NAME
SELECT * EXCLUDE (revision_id, released_at, withdrawn) FROM in_force WHERE NOT withdrawn
