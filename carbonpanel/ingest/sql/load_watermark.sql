-- The plan of the next indicator load.
WITH reached AS (SELECT max(year) AS last_year FROM indicators_raw GROUP BY country_code),
     mark AS (SELECT coalesce(nullif(min(last_year), 0), 1989) AS watermark FROM reached)
SELECT watermark,
       (SELECT count(*) FROM reached) AS countries,
       (SELECT count(*) FROM reached WHERE last_year = watermark) AS slowest_countries,
       CASE WHEN watermark >= 2025 THEN 'skip' WHEN watermark = 1989 THEN 'full'
            ELSE 'append' END AS load_mode,
       CASE WHEN watermark < 2025 THEN watermark + 1 END AS from_year,
       CASE WHEN watermark < 2025 THEN CAST(2026 AS BIGINT) END AS to_year,
       (SELECT count(*) FROM indicators_raw
        WHERE watermark < 2025 AND year > watermark AND year <= 2026) AS stored_rows_in_range
FROM mark
