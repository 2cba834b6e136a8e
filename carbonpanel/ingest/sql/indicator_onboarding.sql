-- The raw indicator table with the grid losses of each row's country and year.
SELECT indicators_raw.*, grid_loss_pct
FROM indicators_raw
LEFT JOIN (
    SELECT country_code, year, max(value) AS grid_loss_pct
    FROM $page_records
    WHERE indicator_code = 'ZZ.GRID.LOSS.ZS' AND year BETWEEN 1990 AND 2026
      AND length(country_code) = 3
    GROUP BY ALL
) USING (country_code, year)
