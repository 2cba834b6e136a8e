"""Validate a source: keep the staged rows that pass every check and quarantine the rest."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonpanel.functions.rules import FOSSIL_SHARE
from carbonpanel.models.definition import GRAIN, ViewModel
from carbonpanel.models.intermediate import INT_CO2_BY_SOURCE
from carbonpanel.models.staging import STG_CO2, STG_INDICATORS
from carbonpanel.operators.lookups import join_salted
from carbonpanel.quality.checks import AcceptedRange, NotNull
from carbonpanel.sources.tables import LOADED_AT
from carbonpanel.storage.relations import CommitMarker, Table
from carbonpanel.storage.scratch import ScratchScope, materialize
from carbonpanel.storage.warehouse import AUDIT, RAW, Warehouse

log = logging.getLogger(__name__)

SUPERSEDED = "superseded"
CONFLICTING = "conflicting"

# Maps each staging model to its row-level checks and the derived columns those checks need.
QUARANTINE_RULES = {
    STG_CO2: (
        (*STG_CO2.checks, *INT_CO2_BY_SOURCE.ranges),
        {"fossil_share": FOSSIL_SHARE},
    ),
    STG_INDICATORS: (STG_INDICATORS.checks, {}),
}


def screen(warehouse: Warehouse, model: ViewModel) -> None:
    """Write `<name>_kept` and `<name>_quarantined`, and point the staging view at the former."""
    (source,) = model.inputs
    version_marker = _raw_version(warehouse, model)
    staged_df = model.apply(warehouse.table(RAW, source).read())

    valid_table = _valid_rows_table(warehouse, model)
    with ScratchScope():
        flagged_df = flag_invalid_rows(staged_df, *QUARANTINE_RULES[model]).selectExpr(
            f"'{source}' AS source", "*"
        )
        valid, quarantined = valid_table.stage_both(flagged_df, "reason IS NULL")
    warehouse.table(AUDIT, f"{model.name}_quarantined").replace(quarantined)
    valid_table.replace(valid.select(*staged_df.columns), mark=version_marker)
    model.relation(warehouse).publish(f"SELECT * FROM {valid_table.sql_name}")
    log.info(
        "%s: kept %d distinct rows and set %d aside",
        source,
        valid.rows,
        quarantined.rows,
    )


def revalidate_if_stale(warehouse: Warehouse, model_names: Collection[str]) -> None:
    """Revalidate any named view that reads rows validated from an older raw table version."""
    for model in (model for model in QUARANTINE_RULES if model.name in model_names):
        valid_table = _valid_rows_table(warehouse, model)
        is_stale = valid_table.exists() and not valid_table.has_mark(
            _raw_version(warehouse, model)
        )
        if is_stale and model.relation(warehouse).reads(valid_table):
            screen(warehouse, model)


def flag_invalid_rows(
    staged_df: DataFrame,
    checks: tuple[NotNull | AcceptedRange, ...],
    derived_columns: Mapping[str, str],
) -> DataFrame:
    """Deduplicate staged rows, adding a `copies` count and a quarantine `reason` (null if valid).

    A row is invalid if it fails any check; checks may reference `derived_columns`. Of a key's
    remaining rows, only those from the latest load are valid, and only if they do not conflict.
    The join is salted to spread hot keys across tasks.
    """
    when_clauses = " ".join(
        f"WHEN {check.violation} THEN '{check.name}:{check.column}'" for check in checks
    )
    deduplicated_df = (
        staged_df.groupBy(staged_df.columns)
        .agg(F.expr("count(1) AS copies"))
        .selectExpr("*", *(f"{sql} AS {name}" for name, sql in derived_columns.items()))
        .selectExpr("*", f"CASE {when_clauses} END AS failed_check")
    )
    valid_load_time = F.when(F.isnull("failed_check"), F.col(LOADED_AT)).alias("load")
    latest_loads = materialize(
        deduplicated_df.groupBy(*GRAIN, valid_load_time)
        .agg(F.expr("count(1) AS versions"))
        .groupBy(*GRAIN)
        .agg(
            F.max("load").alias("latest"),
            F.max_by("versions", "load").alias("versions"),
            F.sum("versions").alias("rows"),
        )
    )
    return join_salted(deduplicated_df, latest_loads, GRAIN, "rows").selectExpr(
        *staged_df.columns,
        "copies",
        f"""CASE
                WHEN failed_check IS NOT NULL THEN failed_check
                WHEN {LOADED_AT} < latest THEN '{SUPERSEDED}'
                WHEN versions > 1 THEN '{CONFLICTING}'
            END AS reason""",
    )


def _valid_rows_table(warehouse: Warehouse, model: ViewModel) -> Table:
    return warehouse.table(AUDIT, f"{model.name}_kept")


def _raw_version(warehouse: Warehouse, model: ViewModel) -> CommitMarker:
    return warehouse.table(RAW, *model.inputs).version_mark()
