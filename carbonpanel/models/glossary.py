"""Source and column descriptions. A column name has the same meaning in every relation."""

from __future__ import annotations

from carbonpanel.functions import rules
from carbonpanel.models.staging import STAGED_NAMES
from carbonpanel.sources.tables import CO2_RAW, INDICATORS_RAW, LOADED_AT

SOURCE_DESCRIPTIONS = {
    CO2_RAW: "The CO2 download's rows that have a country code, replaced by every load.",
    INDICATORS_RAW: "Five energy and development indicators per country and year, load after load.",
}

_COLUMN_DESCRIPTIONS = {
    "emission_id": "Surrogate key: the MD5 of country code and year.",
    "country_code": "The publisher's three-letter code of the country.",
    "country_name": "The publisher's name of the country; not a key.",
    "reference_year": "Calendar year that the figures describe.",
    "profile_year": "Latest year for which the country has a population.",
    "population": "Inhabitants.",
    "gdp_usd": "Gross domestic product, in dollars.",
    "gdp_per_capita_usd": "GDP per inhabitant, in dollars.",
    "co2_mt": "CO2 produced in the country, in megatonnes.",
    "co2_per_capita_t": "CO2 produced per inhabitant, in tonnes.",
    "co2_per_gdp": "CO2 produced per dollar of GDP, in kilograms, as published.",
    "co2_per_unit_energy": "CO2 produced per kWh of energy, in kilograms, as published.",
    **{f"{fuel}_co2_mt": f"CO2 from {fuel}, in megatonnes." for fuel in rules.FUELS},
    **{
        f"{fuel}_share": f"CO2 from {fuel} as a fraction of co2_mt."
        for fuel in rules.FUELS
    },
    "fossil_co2_mt": "CO2 from coal, oil and gas, in megatonnes; a missing fuel counts as zero.",
    "fossil_share": "fossil_co2_mt as a fraction of co2_mt.",
    "cement_co2": "CO2 from cement, in megatonnes.",
    "land_use_change_co2_mt": "CO2 from land-use change, in megatonnes; negative for a sink.",
    "land_use_share": "CO2 from land-use change as a fraction of co2_mt.",
    "other_industry_co2_mt": "CO2 from other industry, in megatonnes.",
    "consumption_co2_mt": "CO2 caused by what the country consumes, in megatonnes.",
    "consumption_co2_per_capita_t": "Consumption-based CO2 per inhabitant, in tonnes.",
    "trade_co2_mt": "Net CO2 embodied in imports, in megatonnes, as published.",
    "emissions_trade_gap_mt": "Consumption minus production; missing consumption counts as zero.",
    "share_global_co2_pct": "The country's part of world CO2, in percent, as published.",
    "renewable_energy_pct": "Renewable part of energy use, in percent.",
    "renewable_electricity_pct": "Renewable part of electricity, in percent.",
    "energy_use_per_capita_kgoe": "Energy use per inhabitant, in kilograms of oil equivalent.",
    "electricity_access_pct": "Inhabitants with electricity, in percent.",
    "urban_population_pct": "Inhabitants who live in towns, in percent.",
    "energy_profile": (
        f"{rules.HIGH_RENEWABLE} from {rules.HIGH_RENEWABLE_MIN_PCT}% renewable energy, "
        f"{rules.TRANSITIONING} from {rules.TRANSITIONING_MIN_PCT}%, "
        f"otherwise or if unknown {rules.FOSSIL_DEPENDENT}."
    ),
    "co2_yoy_change_mt": "co2_mt minus that of the country's previous row, of whatever year.",
    "co2_yoy_change_pct": "The change over the previous co2_mt: a fraction, not a percentage.",
    "fossil_share_yoy_change": "fossil_share minus that of the country's previous row.",
    "co2_rank": "Place within the year by co2_mt; 1 is the largest.",
    "co2_per_capita_rank": "Place within the year by CO2 per inhabitant; 1 is the largest.",
    "fossil_rank": "Place within the year by fossil_share; 1 is the largest, unknown is last.",
    "source_note": "The publisher's remark on the row.",
    LOADED_AT: "Run time of the load that brought the row.",
    "updated_at": "Run time of the build that computed the row.",
}

_COLUMN_ALIASES = {
    "iso_code": "country_code",
    "country_key": "country_code",
    "country": "country_name",
    "year": "reference_year",
    **STAGED_NAMES,
}


def describe_column(name: str) -> str | None:
    """Return a column's description, or None for an extra source column that no model uses."""
    return _COLUMN_DESCRIPTIONS.get(_COLUMN_ALIASES.get(name, name))
