-- The feed's current values, one column per indicator.
SELECT country_code,
       max(country_name) FILTER (indicator_code = 'EG.FEC.RNEW.ZS') AS country_name,
       year,
       max(value) FILTER (indicator_code = 'EG.FEC.RNEW.ZS') AS renewable_energy_pct,
       max(value) FILTER (indicator_code = 'EG.ELC.RNEW.ZS') AS renewable_electricity_pct,
       max(value) FILTER (indicator_code = 'EG.USE.PCAP.KG.OE') AS energy_use_per_capita_kgoe,
       max(value) FILTER (indicator_code = 'EG.ELC.ACCS.ZS') AS electricity_access_pct,
       max(value) FILTER (indicator_code = 'SP.URB.TOTL.IN.ZS') AS urban_population_pct,
       max(fetched_at) AS last_fetched_at
FROM $current_records
GROUP BY country_code, year
