-- The fetched records of all years, joined into wide rows.
WITH records AS MATERIALIZED (FROM $page_records WHERE length(country_code) = 3)
SELECT country_code, a.country_name, year,
       a.value AS renewable_energy_pct, b.value AS renewable_electricity_pct,
       c.value AS energy_use_per_capita_kgoe, d.value AS electricity_access_pct,
       e.value AS urban_population_pct, $run_time AS _ingested_at
FROM (FROM records WHERE indicator_code = 'EG.FEC.RNEW.ZS') a
FULL JOIN (FROM records WHERE indicator_code = 'EG.ELC.RNEW.ZS') b USING (country_code, year)
FULL JOIN (FROM records WHERE indicator_code = 'EG.USE.PCAP.KG.OE') c USING (country_code, year)
FULL JOIN (FROM records WHERE indicator_code = 'EG.ELC.ACCS.ZS') d USING (country_code, year)
FULL JOIN (FROM records WHERE indicator_code = 'SP.URB.TOTL.IN.ZS') e USING (country_code, year)
