"""Update the raw CO2 table by full refresh from the CSV download or by merging revisions."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from carbonpanel.functions.clock import timestamp_literal
from carbonpanel.operators.merging import keys_not_null_sql
from carbonpanel.sources import co2_csv
from carbonpanel.sources.revisions import get_latest_revisions
from carbonpanel.sources.tables import CO2_KEY, CO2_RAW, LOADED_AT
from carbonpanel.storage.relations import Table
from carbonpanel.storage.rewrites import replace_keys
from carbonpanel.storage.scratch import ScratchScope, materialize
from carbonpanel.storage.warehouse import RAW, Warehouse

log = logging.getLogger(__name__)

REJECTED_LINES = "co2_rejected_lines"
KEYLESS_REVISIONS = "co2_keyless_revisions"
EFFECTIVE_REVISIONS = "co2_winning_revisions"


@dataclass(frozen=True)
class RefreshReport:
    """Full refresh row counts. Rows neither rejected nor kept are regions with no country code."""

    rows_read: int
    rows_rejected: int
    rows_kept: int
    rows_loaded: int


@dataclass(frozen=True)
class MergeReport:
    keys_inserted: int
    keys_updated: int
    keys_deleted: int
    revisions_set_aside: int


def refresh_co2(
    warehouse: Warehouse,
    lines: DataFrame,
    run_time: datetime,
    csv_schema: co2_csv.CsvSchema = co2_csv.CURRENT_CSV_SCHEMA,
) -> RefreshReport:
    """Overwrite the raw table with the well-formed CSV rows that have a country code.

    A single pass parses every line, counts the outcomes and stages both the valid rows and the
    rejected lines. The existing table is only replaced after all of these steps succeed.
    """
    metrics = Observation()
    is_valid = f"outcome = '{co2_csv.LOADED}'"
    parsed = co2_csv.parse_lines(lines, csv_schema).observe(
        metrics,
        F.expr(f"count_if(outcome != '{co2_csv.SKIPPED}') AS rows_read"),
        F.expr(f"count_if({co2_csv.IS_REJECTED}) AS rows_rejected"),
        F.expr(f"count_if({is_valid}) AS rows_kept"),
    )
    rows = parsed.filter(f"{is_valid} OR {co2_csv.IS_REJECTED}").withColumns(
        {
            "line": F.expr(f"IF({is_valid}, NULL, line)"),
            LOADED_AT: F.expr(timestamp_literal(run_time)),
        }
    )
    table = warehouse.table(RAW, CO2_RAW)
    valid_batch, rejected_batch = table.stage_both(rows, is_valid)
    warehouse.table(RAW, REJECTED_LINES).replace(
        rejected_batch.select(*lines.columns, "outcome")
    )
    table.replace(valid_batch.select(*csv_schema, LOADED_AT))

    report = RefreshReport(**metrics.get, rows_loaded=valid_batch.rows)
    log.info("%s: %s", table.name, report)
    return report


def merge_revisions(warehouse: Warehouse, revisions: DataFrame) -> MergeReport:
    """Apply the effective revisions to the raw table as inserts, updates and deletes.

    The latest revision per key is persisted, so merges are idempotent and order-independent.
    Only files that contain a revised key are rewritten.
    """
    table = warehouse.table(RAW, CO2_RAW)
    with ScratchScope():
        effective = _upsert_effective_revisions(
            warehouse.table(RAW, EFFECTIVE_REVISIONS), revisions
        )
        existing_keys = (
            table.read().selectExpr(*CO2_KEY, "true AS was_stored").distinct()
        )
        counts = (
            effective.join(existing_keys, CO2_KEY, "left")
            .selectExpr(
                "count_if(was_stored IS NULL AND NOT withdrawn) AS keys_inserted",
                "count_if(was_stored AND NOT withdrawn) AS keys_updated",
                "count_if(was_stored AND withdrawn) AS keys_deleted",
            )
            .first()
        )
        quarantined_count = _quarantine_keyless_revisions(
            warehouse.table(RAW, KEYLESS_REVISIONS), revisions
        )
        replace_keys(
            table, effective.select(*CO2_KEY), effective.filter("NOT withdrawn")
        )

    report = MergeReport(**counts.asDict(), revisions_set_aside=quarantined_count)
    log.info("%s: %s", table.name, report)
    return report


def _upsert_effective_revisions(table: Table, revisions: DataFrame) -> DataFrame:
    """Upsert and return the latest revision per incoming key, across this and earlier feeds."""
    if not table.exists():
        table.replace(get_latest_revisions(revisions))
        return table.read()
    existing = table.read().join(
        revisions.select(*CO2_KEY).distinct(), CO2_KEY, "left_semi"
    )
    effective = materialize(get_latest_revisions(revisions.unionByName(existing)))
    replace_keys(table, effective.select(*CO2_KEY), effective, CO2_KEY)
    return effective


def _quarantine_keyless_revisions(quarantine: Table, revisions: DataFrame) -> int:
    """Quarantine revisions with a null key column, skip duplicates and return the number added."""
    keyless = revisions.filter(f"NOT {keys_not_null_sql(CO2_KEY)}").distinct()
    if quarantine.exists():
        keyless = keyless.join(quarantine.read(), "revision_id", "left_anti")
    batch = quarantine.stage(keyless)
    if batch.rows or not quarantine.exists():
        quarantine.append(batch)
    return batch.rows
