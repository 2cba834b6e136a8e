"""Audits of the join between the two sources: unmatched keys and join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonpanel.functions.rules import HAS_EMISSIONS, HAS_POPULATION
from carbonpanel.models.definition import GRAIN
from carbonpanel.operators.merging import keys_not_null_sql
from carbonpanel.sources.tables import INDICATORS


def compute_code_coverage(
    staged_co2: DataFrame, staged_indicators: DataFrame
) -> DataFrame:
    """Return each country code's year counts by source and its first year without indicators."""
    source_keys = staged_co2.selectExpr(*GRAIN, "true AS from_co2").unionByName(
        staged_indicators.filter(keys_not_null_sql(GRAIN)).selectExpr(
            *GRAIN, "false AS from_co2"
        )
    )
    return (
        source_keys.groupBy(*GRAIN)
        .agg(
            F.expr("any(from_co2) AS in_co2"),
            F.expr("any(NOT from_co2) AS in_indicators"),
        )
        .groupBy("country_code")
        .agg(
            F.expr("count_if(in_co2) AS co2_years"),
            F.expr("count_if(in_indicators) AS indicator_years"),
            F.expr("count_if(in_co2 AND in_indicators) AS shared_years"),
            F.expr(
                "min(reference_year) FILTER (WHERE NOT in_indicators) AS first_unmatched_year"
            ),
        )
        .selectExpr(
            "country_code",
            """CASE WHEN indicator_years = 0 THEN 'co2_only'
                    WHEN co2_years = 0 THEN 'indicators_only'
                    ELSE 'both' END AS presence""",
            "* EXCEPT (country_code)",
        )
    )


def find_near_match_codes(
    staged_co2: DataFrame, staged_indicators: DataFrame
) -> DataFrame:
    """Return CO2 codes with unmatched years that match once both sides are trimmed and uppercased.

    The models join on exact codes, so they classify these years as fossil dependent by default.
    """
    normalized_code = "upper(trim(country_code)) AS plain_code"
    indicator_keys = staged_indicators.select(GRAIN).distinct()
    unmatched_keys = (
        staged_co2.select(GRAIN).distinct().join(indicator_keys, GRAIN, "left_anti")
    )
    normalized_keys = indicator_keys.selectExpr(
        normalized_code, "reference_year", "true AS is_offered"
    ).distinct()
    return (
        unmatched_keys.selectExpr("*", normalized_code)
        .join(normalized_keys, ["plain_code", "reference_year"], "left")
        .groupBy("country_code", "plain_code")
        .agg(
            F.expr("count(1) AS unmatched_years"),
            F.expr("count(is_offered) AS recoverable_years"),
        )
        .filter("recoverable_years > 0")
    )


def find_fanout_keys(staged_co2: DataFrame, staged_indicators: DataFrame) -> DataFrame:
    """Return keys that fan out in the fact table, with the three row counts that multiply."""
    co2_counts = staged_co2.groupBy(GRAIN).agg(
        F.expr(f"count_if({HAS_POPULATION}) AS populated_rows"),
        F.expr(f"count_if({HAS_EMISSIONS}) AS emission_rows"),
    )
    indicator_counts = staged_indicators.groupBy(GRAIN).agg(
        F.expr("count(1) AS indicator_rows")
    )
    fanout_sql = "populated_rows * emission_rows * greatest(indicator_rows, 1)"
    return (
        co2_counts.join(indicator_counts, GRAIN, "left")
        .fillna(0, "indicator_rows")
        .selectExpr("*", f"{fanout_sql} AS fact_rows")
        .filter("fact_rows > 1")
    )


def compute_indicator_completeness(enriched_df: DataFrame) -> DataFrame:
    """Return each indicator's yearly coverage by country count, population share and CO2 share."""

    def weighted_share_sql(indicator: str, weight: str) -> str:
        return f"try_divide(sum(nvl2({indicator}, {weight}, 0)), sum({weight}))"

    coverage_exprs = (
        f"""struct(
                '{name}' AS indicator, count(1) AS countries, count({name}) AS countries_covered,
                {weighted_share_sql(name, "population")} AS population_share,
                {weighted_share_sql(name, "co2_mt")} AS co2_share)"""
        for name in INDICATORS
    )
    return (
        enriched_df.groupBy("reference_year")
        .agg(F.expr(f"array({', '.join(coverage_exprs)}) AS coverage"))
        .selectExpr("reference_year", "inline(coverage)")
    )
