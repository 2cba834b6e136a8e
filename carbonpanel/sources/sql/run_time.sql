-- The default run time.
SELECT TIMESTAMPTZ '2026-03-01 06:00:00+00'
