-- The feed's faults per hour and indicator.
SELECT to_timestamp(floor(epoch_us(fetched_at) / 3.6e9) * 3600) AS hour_start,
       ifnull(indicator.id, 'unknown') AS indicator_code,
       count(*) AS records, count(*) - count(value) AS null_values,
       count(*) FILTER (
           (length(countryiso3code) = 3 AND regexp_full_match(date, '[0-9]{4}')) IS NOT TRUE
       ) AS bad_keys,
       count(*) FILTER (
           indicator.id IN ('EG.FEC.RNEW.ZS', 'EG.ELC.ACCS.ZS') AND (value < 0 OR value > 100)
       ) AS out_of_range
FROM (SELECT DISTINCT * FROM indicator_records)
GROUP BY ALL
