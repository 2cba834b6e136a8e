-- Totals per year of the merged CO2 table.
WITH merged AS MATERIALIZED $co2_revisions_merge, figures AS (
    SELECT iso_code, year, max(co2) AS figure
    FROM (WITH co2_raw AS (FROM merged) FROM $country_rows)
    WHERE co2 IS NOT NULL
    GROUP BY iso_code, year
)
SELECT year AS reference_year, count(*) AS countries, count(revision_id) AS revised_countries,
       sum(figure) AS co2_mt, first(iso_code ORDER BY figure DESC, iso_code) AS top_country,
       max(figure) AS top_co2_mt
FROM figures LEFT JOIN $revisions_in_force USING (iso_code, year)
GROUP BY year
