"""Audits of the raw tables for data quality issues that the declared checks do not cover."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonpanel.functions.rules import FIRST_YEAR, HAS_POPULATION, is_country
from carbonpanel.models.definition import GRAIN
from carbonpanel.operators.merging import keys_not_null_sql, union_all
from carbonpanel.sources.tables import LOADED_AT

# Published ratios are rounded, so comparisons allow an absolute plus a relative tolerance.
ABSOLUTE_TOLERANCE = 0.002
RELATIVE_TOLERANCE = 0.01

# (published measure, staged column, SQL that recomputes it from the same row's totals)
_DERIVED_MEASURES = (
    (
        "co2_per_capita",
        "co2_per_capita_t",
        "IF(population > 0, co2_mt * 1e6 / population, NULL)",
    ),
    ("co2_per_gdp", "co2_per_gdp", "IF(gdp_usd > 0, co2_mt * 1e9 / gdp_usd, NULL)"),
    ("trade_co2", "trade_co2_mt", "consumption_co2_mt - co2_mt"),
)


def find_duplicate_keys(model_name: str, staged_df: DataFrame) -> DataFrame:
    """Return country-years with multiple rows. The rows are exact duplicates if `versions` is 1."""
    keyed_df = staged_df.filter(keys_not_null_sql(GRAIN))
    duplicate_keys = (
        keyed_df.groupBy(GRAIN)
        .agg(
            F.expr("count(1) AS row_count"),
            F.expr(f"count(DISTINCT {LOADED_AT}) AS loads"),
        )
        .filter("row_count > 1")
    )
    version_counts = (
        keyed_df.drop(LOADED_AT)
        .distinct()
        .groupBy(GRAIN)
        .agg(F.expr("count(1) AS versions"))
    )
    return duplicate_keys.join(version_counts, GRAIN).selectExpr(
        f"'{model_name}' AS model", "*"
    )


def summarize_filter_outcomes(co2_raw: DataFrame) -> DataFrame:
    """Summarize the raw CO2 rows and emissions that each filter excludes from the fact table."""
    outcome_sql = f"""
        CASE
            WHEN iso_code IS NULL THEN 'no_code'
            WHEN NOT {is_country("iso_code")} THEN 'aggregate_code'
            WHEN year IS NULL THEN 'no_year'
            WHEN year < {FIRST_YEAR} THEN 'before_{FIRST_YEAR}'
            WHEN ({HAS_POPULATION}) IS NOT TRUE THEN 'no_population'
            WHEN co2 IS NULL THEN 'no_co2'
            ELSE 'kept'
        END AS outcome"""
    outcome_totals = co2_raw.groupBy(F.expr(outcome_sql)).agg(
        F.expr("count(1) AS row_count"),
        F.expr("count(DISTINCT iso_code) AS countries"),
        F.expr("sum(co2) AS co2_mt"),
    )
    # The unpartitioned window is safe: there is one row per outcome, so at most seven.
    return outcome_totals.selectExpr(
        "*", "row_count / sum(row_count) OVER () AS row_share"
    )


def find_inconsistent_ratios(staged_co2: DataFrame) -> DataFrame:
    """Return published ratios and trade figures that are inconsistent with their row's totals."""
    stack_args = ", ".join(
        f"'{name}', {column}, {sql}" for name, column, sql in _DERIVED_MEASURES
    )
    tolerance = f"{ABSOLUTE_TOLERANCE}D + {RELATIVE_TOLERANCE}D * abs(recomputed)"
    return staged_co2.selectExpr(
        *GRAIN,
        f"stack({len(_DERIVED_MEASURES)}, {stack_args}) AS (measure, reported, recomputed)",
    ).filter(f"abs(reported - recomputed) > {tolerance}")


def profile_measures(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile the completeness, range and spread of every double column in the given tables."""
    return union_all(_profile_table_measures(name, df) for name, df in tables.items())


def _profile_table_measures(table_name: str, df: DataFrame) -> DataFrame:
    """Profile one table. Only the exact distinct counts need a shuffle, and only of the values."""
    measures = [column for column, data_type in df.dtypes if data_type == "double"]
    profile_exprs = (
        f"""struct(
                {position} AS place, '{name}' AS column_name, count(1) AS row_count,
                count(1) - count({name}) AS null_count, count_if({name} < 0) AS negative_count,
                min({name}) AS min_value, max({name}) AS max_value,
                sum({name}) / count({name}) AS mean_value, stddev({name}) AS stddev_value)"""
        for position, name in enumerate(measures)
    )
    distinct_counts = (
        df.selectExpr(f"posexplode(array({', '.join(measures)})) AS (place, value)")
        .filter("value IS NOT NULL")
        .groupBy("place")
        .agg(F.expr("count(DISTINCT value) AS distinct_count"))
    )
    return (
        df.selectExpr(f"inline(array({', '.join(profile_exprs)}))")
        .join(distinct_counts, "place", "left")
        .selectExpr(
            f"'{table_name}' AS source_table",
            "column_name",
            *(f"{stat}_count" for stat in ("row", "null", "negative")),
            "coalesce(distinct_count, 0) AS distinct_count",
            *(f"{stat}_value" for stat in ("min", "max", "mean", "stddev")),
        )
    )
