"""Intermediate models: emissions by source, and a yearly country profile joining both datasets."""

from __future__ import annotations

from collections.abc import Callable

from carbonpanel.functions import rules
from carbonpanel.models.definition import GRAIN, CountedViewModel, ViewModel
from carbonpanel.models.staging import STG_CO2, STG_INDICATORS
from carbonpanel.quality.checks import AcceptedRange, NotNull
from carbonpanel.sources.tables import INDICATORS, LOADED_AT
from carbonpanel.storage.warehouse import INTERMEDIATE

_IDENTIFIER_COLUMNS = ("country_code", "country_name", "reference_year")
_GRAIN_SQL = ", ".join(GRAIN)

_BY_SOURCE_COLUMNS = (
    *_IDENTIFIER_COLUMNS,
    "co2_mt",
    *(
        f"{source}_co2_mt"
        for source in (*rules.FUELS, "land_use_change", "other_industry")
    ),
    *(
        f"{rules.share_of_co2(f'{fuel}_co2_mt')} AS {fuel}_share"
        for fuel in rules.FUELS
    ),
    f"{rules.share_of_co2('land_use_change_co2_mt')} AS land_use_share",
    f"{rules.FOSSIL_CO2} AS fossil_co2_mt",
    f"{rules.FOSSIL_SHARE} AS fossil_share",
    f"{rules.TRADE_GAP} AS emissions_trade_gap_mt",
)

INT_CO2_BY_SOURCE = ViewModel(
    name="int_co2_by_source",
    layer=INTERMEDIATE,
    description="Emissions by source, with shares, the fossil total and the trade gap.",
    inputs=(STG_CO2.name,),
    query=f"SELECT {', '.join(_BY_SOURCE_COLUMNS)} FROM {{stg_co2}} WHERE {rules.HAS_EMISSIONS}",
    checks=(*map(NotNull, GRAIN), AcceptedRange("fossil_share", 0, 1.1)),
)


def create_profile_model(
    classify_energy: Callable[[str], str] = rules.energy_profile,
) -> CountedViewModel:
    """Create the country profile model, using `classify_energy` to classify the renewable share.

    Reloads accumulate duplicate indicator rows, so these are aggregated before the join. The marts
    need no individual indicators, so they read one row per key and energy class regardless of the
    number of loads.
    """
    return CountedViewModel(
        name="int_countries_profile",
        layer=INTERMEDIATE,
        description="A country's year from both sources, with GDP per head and an energy class.",
        inputs=(STG_CO2.name, STG_INDICATORS.name),
        query=f"""
            SELECT {", ".join(_IDENTIFIER_COLUMNS)}, population, gdp_usd,
                   {rules.GDP_PER_CAPITA} AS gdp_per_capita_usd, co2_per_unit_energy, {{detail}}
                   coalesce(energy_profile, {classify_energy("double(NULL)")}) AS energy_profile,
                   coalesce(copies, 1) AS copies, last_load
            FROM {{stg_co2}} AS co2
            LEFT JOIN (
                SELECT {_GRAIN_SQL}, {{detail}}
                       {classify_energy("renewable_energy_pct")} AS energy_profile,
                       count(1) AS copies,
                       max(struct({LOADED_AT}, renewable_energy_pct)) AS last_load
                FROM {{stg_indicators}}
                GROUP BY ALL
            ) AS loads USING ({_GRAIN_SQL})
            WHERE {rules.HAS_POPULATION}
        """,
        columns=(
            *_IDENTIFIER_COLUMNS,
            *("population", "gdp_usd", "gdp_per_capita_usd", "co2_per_unit_energy"),
            *INDICATORS,
            "energy_profile",
        ),
        detail=INDICATORS,
        checks=tuple(map(NotNull, GRAIN)),
    )


INT_COUNTRIES_PROFILE = create_profile_model()
