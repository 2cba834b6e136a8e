-- The class of the enclosing row's renewable share.
SELECT CASE WHEN renewable_energy_pct >= 50 THEN 'high_renewable'
            WHEN renewable_energy_pct >= 20 THEN 'transitioning'
            ELSE 'fossil_dependent' END
