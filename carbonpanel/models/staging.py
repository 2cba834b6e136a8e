"""Staging models: one view per raw table, standardizing names and types for downstream layers."""

from __future__ import annotations

from carbonpanel.functions.rules import FIRST_YEAR, is_country
from carbonpanel.models.definition import GRAIN, ViewModel
from carbonpanel.quality.checks import AcceptedRange, NotNull
from carbonpanel.sources.tables import (
    CO2_MEASURES,
    CO2_RAW,
    INDICATORS,
    INDICATORS_RAW,
    LOADED_AT,
)
from carbonpanel.storage.warehouse import STAGING

# Unit suffixes appended to raw measure names. Measures not listed here keep their names.
_UNITS = {
    "gdp": "usd",
    "co2": "mt",
    "co2_per_capita": "t",
    "coal_co2": "mt",
    "oil_co2": "mt",
    "gas_co2": "mt",
    "land_use_change_co2": "mt",
    "other_industry_co2": "mt",
    "consumption_co2": "mt",
    "consumption_co2_per_capita": "t",
    "trade_co2": "mt",
    "share_global_co2": "pct",
}
STAGED_NAMES = {
    raw: f"{raw}_{_UNITS[raw]}" if raw in _UNITS else raw for raw in CO2_MEASURES
}

IS_STAGED_CO2 = f"{is_country('iso_code')} AND year >= {FIRST_YEAR}"
STAGED_CO2_COLUMNS = (
    "iso_code AS country_code",
    "country AS country_name",
    "CAST(year AS BIGINT) AS reference_year",
    *(f"CAST({raw} AS DOUBLE) AS {staged}" for raw, staged in STAGED_NAMES.items()),
    LOADED_AT,
)
_STAGED_INDICATOR_COLUMNS = (
    "country_code",
    "country_name",
    "CAST(year AS BIGINT) AS reference_year",
    *(f"CAST({column} AS DOUBLE) AS {column}" for column in INDICATORS),
    LOADED_AT,
)

STG_CO2 = ViewModel(
    name="stg_co2",
    layer=STAGING,
    description=f"CO2 figures of countries from {FIRST_YEAR} on, without the publisher's regions.",
    inputs=(CO2_RAW,),
    query=f"SELECT {', '.join(STAGED_CO2_COLUMNS)} FROM {{co2_raw}} WHERE {IS_STAGED_CO2}",
    checks=(
        *map(NotNull, GRAIN),
        AcceptedRange("co2_mt", 0, 40_000),
        AcceptedRange("oil_co2_mt", 0, 10_000),
    ),
)

STG_INDICATORS = ViewModel(
    name="stg_indicators",
    layer=STAGING,
    description="Energy and development indicators of every load, for rows that have a code.",
    inputs=(INDICATORS_RAW,),
    query=(
        f"SELECT {', '.join(_STAGED_INDICATOR_COLUMNS)} FROM {{indicators_raw}} "
        "WHERE country_code IS NOT NULL"
    ),
    checks=(
        *map(NotNull, GRAIN),
        AcceptedRange("renewable_energy_pct", 0, 100),
        AcceptedRange("electricity_access_pct", 0, 100),
    ),
)
