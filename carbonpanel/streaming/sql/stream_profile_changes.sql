-- The renewable-share records whose class differs from the previous record's.
SELECT record_id, country_code, year, fetched_at AS changed_at,
       lag(profile) OVER w AS old_profile, profile AS new_profile,
       lag(value) OVER w AS old_value, value AS new_value
FROM (
    SELECT DISTINCT *, $energy_class AS profile
    FROM (SELECT *, value AS renewable_energy_pct FROM $usable_records)
    WHERE indicator_code = 'EG.FEC.RNEW.ZS'
)
WINDOW w AS (PARTITION BY country_code, year ORDER BY fetched_at, record_id)
QUALIFY old_profile != new_profile
