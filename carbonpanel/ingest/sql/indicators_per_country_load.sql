-- The fetched rows that lie past their own country's last stored year.
FROM $indicators_first_load AS fetched
WHERE NOT EXISTS (
    FROM indicators_raw AS stored
    WHERE stored.country_code = fetched.country_code AND stored.year >= fetched.year
)
