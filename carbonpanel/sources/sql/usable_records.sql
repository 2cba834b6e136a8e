-- The feed's records of a known indicator that have a value, a three-character code and a year.
SELECT record_id, indicator.id AS indicator_code, countryiso3code AS country_code,
       country.value AS country_name, TRY_CAST(date AS BIGINT) AS year, value, fetched_at
FROM indicator_records
WHERE indicator.id IN ('EG.FEC.RNEW.ZS', 'EG.ELC.RNEW.ZS', 'EG.USE.PCAP.KG.OE', 'EG.ELC.ACCS.ZS',
                       'SP.URB.TOTL.IN.ZS')
  AND value IS NOT NULL AND length(countryiso3code) = 3 AND regexp_full_match(date, '[0-9]{4}')
