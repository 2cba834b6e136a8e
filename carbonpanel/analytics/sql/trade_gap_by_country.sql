-- Each country's consumption against its production.
SELECT country_code, count(consumption_co2) AS years_reported,
       count(*) - count(consumption_co2) AS years_missing,
       round(sum(co2) FILTER (consumption_co2 IS NOT NULL), 6) AS production_mt,
       round(sum(consumption_co2), 6) AS consumption_mt,
       round(sum(consumption_co2 - co2), 6) AS gap_mt,
       round(sum(ifnull(consumption_co2, 0) - co2), 6) AS mart_gap_mt,
       CASE WHEN gap_mt > 0 THEN 'net_importer' WHEN gap_mt < 0 THEN 'net_exporter'
            WHEN gap_mt = 0 THEN 'balanced' ELSE 'unknown' END AS trade_role
FROM $country_years
GROUP BY country_code
