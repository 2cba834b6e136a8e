-- Every pairing of a profile row and an emissions row of one country and year.
SELECT md5(country_code || '-' || reference_year) AS emission_id,
       country_code, p.country_name, reference_year, population, gdp_usd, gdp_per_capita_usd,
       energy_profile, co2_mt, fossil_co2_mt, fossil_share,
       COLUMNS('^(coal|oil|gas|land_use_change)_co2_mt'), COLUMNS('^(coal|oil|gas)_share'),
       emissions_trade_gap_mt, $run_time AS updated_at
FROM $int_countries_profile AS p
JOIN $int_co2_by_source USING (country_code, reference_year)
