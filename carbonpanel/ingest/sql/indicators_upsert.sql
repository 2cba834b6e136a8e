-- The compacted indicator table after applying the records that are newer than their rows.
WITH stored AS $indicators_compaction, applied AS (
    SELECT country_code, year, max(fetched_at) AS fetched_at,
           max(r.country_name) FILTER (indicator_code = 'EG.FEC.RNEW.ZS') AS name,
           map_from_entries(list((indicator_code, value))) AS polled
    FROM $current_records AS r LEFT JOIN stored USING (country_code, year)
    WHERE _ingested_at IS NULL OR fetched_at > _ingested_at
    GROUP BY country_code, year
)
SELECT country_code, coalesce(name, country_name) AS country_name, year,
       coalesce(polled['EG.FEC.RNEW.ZS'], renewable_energy_pct) AS renewable_energy_pct,
       coalesce(polled['EG.ELC.RNEW.ZS'], renewable_electricity_pct) AS renewable_electricity_pct,
       coalesce(polled['EG.USE.PCAP.KG.OE'], energy_use_per_capita_kgoe)
           AS energy_use_per_capita_kgoe,
       coalesce(polled['EG.ELC.ACCS.ZS'], electricity_access_pct) AS electricity_access_pct,
       coalesce(polled['SP.URB.TOTL.IN.ZS'], urban_population_pct) AS urban_population_pct,
       coalesce(fetched_at, _ingested_at) AS _ingested_at
FROM stored FULL JOIN applied USING (country_code, year)
