"""The country-year panel, deduplicated to exactly one row per country and year.

The marts retain duplicates so that their quality checks can detect them. Analyses must not
double-count a country, so they use this panel. Duplicates are merged by taking each column's
maximum, which does not depend on row order or on how often a row was loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbonpanel.functions import rules
from carbonpanel.models.definition import GRAIN
from carbonpanel.models.staging import STG_CO2, STG_INDICATORS
from carbonpanel.operators.merging import max_per_key, latest_max_per_key
from carbonpanel.sources.tables import (
    CO2_RAW,
    INDICATORS,
    INDICATORS_RAW,
    LOADED_AT,
    read_landed,
)
from carbonpanel.storage.relations import Table
from carbonpanel.storage.warehouse import MARTS, RAW, Warehouse

PANEL = "country_year_panel"

# Predicate for the staged rows that are included in the fact table.
HAS_FACT = f"{rules.HAS_POPULATION} AND {rules.HAS_EMISSIONS}"

# A country has at most one panel row per calendar year, so this window always fits in a task.
COUNTRY_WINDOW = "PARTITION BY country_code ORDER BY reference_year"


def country_years(co2_raw: DataFrame) -> DataFrame:
    """Return one staged CO2 row for each country and year that has population and CO2 values."""
    return max_per_key(STG_CO2.apply(co2_raw).filter(HAS_FACT).drop(LOADED_AT), GRAIN)


def get_latest_indicators(indicators_raw: DataFrame) -> DataFrame:
    """Return the five indicators from the latest load of each country code and year."""
    staged = STG_INDICATORS.apply(indicators_raw).drop("country_name")
    return latest_max_per_key(staged, GRAIN, LOADED_AT)


def enriched_years(co2_raw: DataFrame, indicators_raw: DataFrame) -> DataFrame:
    """Enrich the output of `country_years` with indicators and an energy class.

    Both sides are already partitioned by the join key, so the join adds no shuffle.
    """
    joined = country_years(co2_raw).join(
        get_latest_indicators(indicators_raw), GRAIN, "left"
    )
    return joined.selectExpr(
        f"* EXCEPT ({LOADED_AT})",
        f"{LOADED_AT} IS NOT NULL AS has_indicators",
        f"{rules.energy_profile('renewable_energy_pct')} AS energy_profile",
    )


def with_prior_row(country_years: DataFrame, *columns: str) -> DataFrame:
    """Add a `prior` struct with the year and `columns` of the country's previous panel row.

    `prior` is null for a country's first row. The `follows_prior` flag is true when the previous
    row is from the preceding calendar year.
    """
    lag_sql = f"lag(struct({', '.join(['reference_year', *columns])})) OVER ({COUNTRY_WINDOW})"
    return country_years.selectExpr("*", f"{lag_sql} AS prior").selectExpr(
        "*", "prior.reference_year <=> reference_year - 1 AS follows_prior"
    )


def publish_panel(warehouse: Warehouse) -> Table:
    """Stage the panel, validate that its key is unique, and then replace the mart."""
    raw_dfs = (warehouse.table(RAW, name).read() for name in (CO2_RAW, INDICATORS_RAW))
    panel_df = enriched_years(*raw_dfs).selectExpr(
        "country_code",
        "country_name",
        "reference_year",
        "population",
        "gdp_usd",
        f"{rules.GDP_PER_CAPITA} AS gdp_per_capita_usd",
        "co2_mt",
        f"{rules.TONNES_PER_CAPITA} AS co2_per_capita_t",
        *INDICATORS,
        "has_indicators",
        "energy_profile",
    )
    table = warehouse.table(MARTS, PANEL)
    batch = table.stage(panel_df)
    if not batch.read().groupBy(*GRAIN).count().filter("count > 1").isEmpty():
        raise ValueError(f"{PANEL} would hold a country and year more than once")
    table.replace(batch)
    return table


def load_country_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `country_years` on the landed data in `data_dir`."""
    return country_years(read_landed(spark, data_dir, CO2_RAW))


def load_enriched_country_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `enriched_years` on the landed data in `data_dir`."""
    return enriched_years(
        read_landed(spark, data_dir, CO2_RAW),
        read_landed(spark, data_dir, INDICATORS_RAW),
    )
