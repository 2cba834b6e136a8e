"""Track changes between loads and releases that overwriting a table would otherwise lose."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonpanel.operators.merging import (
    max_per_key,
    keys_not_null_sql,
    last_row_per_key,
)
from carbonpanel.operators.sequence import with_neighbours
from carbonpanel.operators.slicing import plan_slicing
from carbonpanel.sources.tables import (
    CO2_KEY,
    CO2_MEASURES,
    CO2_RAW,
    INDICATOR_KEY,
    INDICATORS,
    LOADED_AT,
)
from carbonpanel.storage.relations import Table
from carbonpanel.storage.warehouse import AUDIT, RAW, Warehouse

VERSION_HISTORY = "co2_version_history"


def find_restatements(indicators_raw: DataFrame) -> DataFrame:
    """Return indicator values that differ from the previous load of the same country and year."""
    valid_rows = indicators_raw.filter(keys_not_null_sql(INDICATOR_KEY))
    loads = max_per_key(
        valid_rows.selectExpr(*INDICATOR_KEY, LOADED_AT, *INDICATORS),
        [*INDICATOR_KEY, LOADED_AT],
    )
    slicing = plan_slicing(valid_rows, INDICATOR_KEY, [LOADED_AT])
    stack_args = ", ".join(
        f"'{column}', previous.{column}, {column}" for column in INDICATORS
    )
    return (
        with_neighbours(loads, slicing, [LOADED_AT, *INDICATORS])
        .filter("previous IS NOT NULL")
        .selectExpr(
            *INDICATOR_KEY,
            f"{LOADED_AT} AS changed_at",
            f"previous.{LOADED_AT} AS previous_at",
            f"stack({len(INDICATORS)}, {stack_args}) AS (indicator, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .selectExpr(
            *INDICATOR_KEY,
            "indicator",
            "changed_at",
            "previous_at",
            "old_value",
            "new_value",
        )
    )


def diff_releases(old_release: DataFrame, new_release: DataFrame) -> DataFrame:
    """Return one row per measure added, removed or revised between two raw CO2 releases."""

    def aggregate_measures(release: DataFrame, alias: str) -> DataFrame:
        valid_rows = release.filter(keys_not_null_sql(CO2_KEY)).selectExpr(
            *CO2_KEY, *CO2_MEASURES
        )
        return max_per_key(valid_rows, CO2_KEY).selectExpr(
            *CO2_KEY, f"struct({', '.join(CO2_MEASURES)}) AS {alias}"
        )

    stack_args = ", ".join(
        f"'{measure}', old.{measure}, new.{measure}" for measure in CO2_MEASURES
    )
    return (
        aggregate_measures(old_release, "old")
        .join(aggregate_measures(new_release, "new"), CO2_KEY, "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            *CO2_KEY,
            """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'revised'
               END AS change_kind""",
            f"stack({len(CO2_MEASURES)}, {stack_args}) AS (measure, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .selectExpr(*CO2_KEY, "measure", "change_kind", "old_value", "new_value")
    )


def build_version_history(co2_raw: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the published CO2 value for each country code and year."""
    load_events = (
        co2_raw.filter(keys_not_null_sql(CO2_KEY))
        .groupBy(*CO2_KEY)
        .agg(
            F.expr(f"max({LOADED_AT}) AS valid_from"),
            F.expr("struct(max(co2) AS co2) AS figure"),
        )
    )
    # A null struct marks a withdrawal, because a published value may itself be null.
    revision_events = revisions.filter(keys_not_null_sql(CO2_KEY)).selectExpr(
        *CO2_KEY,
        "released_at AS valid_from",
        "revision_id",
        "IF(withdrawn, NULL, struct(co2)) AS figure",
    )
    # Load events have no revision_id, so any revision with the same timestamp takes precedence.
    events = last_row_per_key(
        revision_events.unionByName(load_events, allowMissingColumns=True),
        [*CO2_KEY, "valid_from"],
        ["revision_id"],
    )
    slicing = plan_slicing(revision_events, CO2_KEY, ["valid_from"])
    changes = (
        with_neighbours(events, slicing, ["figure"])
        .filter("figure IS DISTINCT FROM previous.figure")
        .selectExpr(*CO2_KEY, "valid_from", "figure")
    )
    periods = with_neighbours(
        changes, slicing, ["valid_from"], "IF(figure IS NULL, 0L, 1L)"
    )
    return periods.filter("figure IS NOT NULL").selectExpr(
        *CO2_KEY,
        "running_total AS version",
        "figure.co2",
        "valid_from",
        "next.valid_from AS valid_to",
        "next IS NULL AS is_current",
    )


def publish_version_history(warehouse: Warehouse, revisions: DataFrame) -> Table:
    """Write the version history table from the raw CO2 table and revisions not yet merged."""
    history_table = warehouse.table(AUDIT, VERSION_HISTORY)
    history_table.replace(
        build_version_history(warehouse.table(RAW, CO2_RAW).read(), revisions)
    )
    return history_table
