-- The first line of every file of the CO2 download.
SELECT 'country,iso_code,year,population,gdp,co2,co2_per_capita,co2_per_gdp,coal_co2,oil_co2,'
    || 'gas_co2,land_use_change_co2,other_industry_co2,consumption_co2,consumption_co2_per_capita,'
    || 'trade_co2,share_global_co2,co2_per_unit_energy,cement_co2,source_note'
