"""Mart models: the emissions fact table, trend and ranking tables, and the country dimension."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from carbonpanel.functions import rules
from carbonpanel.functions.clock import timestamp_literal
from carbonpanel.models.definition import GRAIN, TableModel
from carbonpanel.models.intermediate import INT_CO2_BY_SOURCE, INT_COUNTRIES_PROFILE
from carbonpanel.operators.merging import last_row_per_key
from carbonpanel.operators.ranking import with_ranks
from carbonpanel.operators.repeating import join_counted, repeat_rows
from carbonpanel.operators.sequence import with_neighbours
from carbonpanel.operators.slicing import plan_slicing
from carbonpanel.quality.checks import AcceptedRange, NotNull, Unique
from carbonpanel.storage.warehouse import MARTS

# Order each country's fact rows by year. The other columns only break ties for duplicate years.
_TREND_ORDER = (
    "reference_year",
    "co2_mt",
    "fossil_share",
    "gdp_per_capita_usd",
    "energy_profile",
    "country_name",
)

_RANK_EXPRESSIONS = {
    "co2_rank": "co2_mt",
    "co2_per_capita_rank": rules.MEGATONNES_PER_CAPITA,
    "fossil_rank": "fossil_share",
}

# A country's profile comes from its latest year. The other columns only break ties within a year.
_PROFILE_ORDER = (
    "reference_year",
    "population",
    "gdp_usd",
    "co2_per_unit_energy",
    "country_name",
    "last_load",
)


def emissions_fact(
    profile: DataFrame, by_source: DataFrame, run_time: datetime
) -> DataFrame:
    """Join profiles to emissions on country and year, and cluster the result by that key.

    Duplicate profile rows arrive as counts and are only expanded just before the write. The
    surrogate key is added last, since it would be the largest column to materialize and shuffle.
    """
    pruned_profile = profile.drop("co2_per_unit_energy", "last_load")
    joined = join_counted(
        pruned_profile, by_source.drop("country_name"), GRAIN, "copies"
    )
    counted_df = joined.selectExpr(
        "country_code",
        "country_name",
        "reference_year",
        "population",
        "gdp_usd",
        "gdp_per_capita_usd",
        "energy_profile",
        "co2_mt",
        "fossil_co2_mt",
        "fossil_share",
        *(f"{source}_co2_mt" for source in (*rules.FUELS, "land_use_change")),
        *(f"{fuel}_share" for fuel in rules.FUELS),
        "emissions_trade_gap_mt",
        "copies",
    )
    return repeat_rows(counted_df, "copies", GRAIN).selectExpr(
        f"{rules.EMISSION_ID} AS emission_id",
        "*",
        f"{timestamp_literal(run_time)} AS updated_at",
    )


def compute_emissions_trend(fact: DataFrame, fact_rows: int | None = None) -> DataFrame:
    """Compute each fact row's change from the country's previous row, even across year gaps.

    `fact` must be a file scan. The window leaves the rows clustered by country and year, so
    writing them needs no shuffle.
    """
    # Exact duplicates can be in any order. Breaking ties by file position lets them span slices.
    with_position = fact.selectExpr(
        "*", "xxhash64(_metadata.file_name, _metadata.row_index) AS place"
    )
    slicing = plan_slicing(
        with_position, ["country_code"], [*_TREND_ORDER, "place"], fact_rows
    )
    with_previous = with_neighbours(
        with_position, slicing, ["co2_mt", "fossil_share"], in_ranges=True
    )
    return with_previous.selectExpr(
        "emission_id",
        "country_code",
        "country_name",
        "reference_year",
        "co2_mt",
        "co2_mt - previous.co2_mt AS co2_yoy_change_mt",
        "try_divide(co2_mt - previous.co2_mt, previous.co2_mt) AS co2_yoy_change_pct",
        "fossil_share",
        "fossil_share - previous.fossil_share AS fossil_share_yoy_change",
        "gdp_per_capita_usd",
        "energy_profile",
        "updated_at",
    )


def country_ranking(
    fact: DataFrame, run_time: datetime, fact_rows: int | None = None
) -> DataFrame:
    """Rank stored fact rows within each year by emissions, emissions per capita and fossil share."""
    ranked = with_ranks(
        fact, ["reference_year"], _RANK_EXPRESSIONS, is_scan=True, rows=fact_rows
    )
    return ranked.selectExpr(
        "country_code",
        "country_name",
        "reference_year",
        "co2_mt",
        "gdp_per_capita_usd",
        "fossil_share",
        "energy_profile",
        *_RANK_EXPRESSIONS,
        "population",
        f"{timestamp_literal(run_time)} AS updated_at",
    )


def country_dimension(profile: DataFrame, run_time: datetime) -> DataFrame:
    """Return each country's latest profile row, with the energy class from that year's last load."""
    return last_row_per_key(
        profile.drop("copies"), ["country_code"], _PROFILE_ORDER
    ).selectExpr(
        "country_code AS country_key",
        "country_name",
        "reference_year AS profile_year",
        "population",
        "gdp_usd",
        "gdp_per_capita_usd",
        "energy_profile",
        "co2_per_unit_energy",
        f"{timestamp_literal(run_time)} AS updated_at",
    )


FCT_CO2_EMISSIONS = TableModel(
    name="fct_co2_emissions",
    layer=MARTS,
    description="Profile and emissions by source for each country and year.",
    inputs=(INT_COUNTRIES_PROFILE.name, INT_CO2_BY_SOURCE.name),
    compute=emissions_fact,
    passed_on=(
        "emission_id",
        "country_code",
        *_TREND_ORDER,
        "population",
        "updated_at",
    ),
    checks=(
        Unique("emission_id"),
        *map(NotNull, ("emission_id", *GRAIN)),
        AcceptedRange("co2_mt", 0, 40_000),
    ),
)

FCT_EMISSIONS_TREND = TableModel(
    name="fct_emissions_trend",
    layer=MARTS,
    description="Change in emissions and fossil share from one fact row of a country to the next.",
    inputs=(FCT_CO2_EMISSIONS.name,),
    compute=lambda fact, _run_time, fact_rows=None: compute_emissions_trend(
        fact, fact_rows
    ),
    sized_by=(FCT_CO2_EMISSIONS.name,),
    checks=(Unique("emission_id"), NotNull("emission_id"), NotNull("country_code")),
)

FCT_COUNTRY_RANKING = TableModel(
    name="fct_country_ranking",
    layer=MARTS,
    description="Each year's order of countries by emissions, emissions per head and fossil share.",
    inputs=(FCT_CO2_EMISSIONS.name,),
    compute=country_ranking,
    sized_by=(FCT_CO2_EMISSIONS.name,),
    checks=tuple(map(NotNull, GRAIN)),
)

DIM_COUNTRY = TableModel(
    name="dim_country",
    layer=MARTS,
    description="One row per country, holding its most recent profile.",
    inputs=(INT_COUNTRIES_PROFILE.name,),
    compute=country_dimension,
    checks=(Unique("country_key"), NotNull("country_key")),
)
