"""Maintain one row per key in the raw indicator table through deduplication and upserts."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from carbonpanel.operators.merging import keys_not_null_sql, latest_max_per_key
from carbonpanel.sources.records import get_current_records
from carbonpanel.sources.tables import (
    INDICATOR_KEY,
    INDICATORS,
    INDICATORS_RAW,
    LOADED_AT,
    COUNTRY_NAME_INDICATOR,
)
from carbonpanel.storage.relations import Table
from carbonpanel.storage.warehouse import RAW, Warehouse

log = logging.getLogger(__name__)

KEYLESS_ROWS = "indicators_keyless_rows"

# Provenance columns added by compaction, mapped to their default expressions for uncompacted rows.
_PROVENANCE_DEFAULTS = {"first_ingested_at": LOADED_AT, "rows_merged": "1L"}


@dataclass(frozen=True)
class UpsertReport:
    rows_inserted: int
    rows_updated: int
    rows_unchanged: int


def deduplicate_indicators(indicators_raw: DataFrame) -> DataFrame:
    """Return one row per non-null key from its latest load, preserving provenance across reruns."""
    first_ingested_expr, row_count_expr = (
        (
            f"coalesce({column}, {default_expr})"
            if column in indicators_raw.columns
            else default_expr
        )
        for column, default_expr in _PROVENANCE_DEFAULTS.items()
    )
    merged = latest_max_per_key(
        indicators_raw.filter(keys_not_null_sql(INDICATOR_KEY)),
        INDICATOR_KEY,
        LOADED_AT,
        {
            "first_ingested_at": f"min({first_ingested_expr})",
            "rows_merged": f"sum({row_count_expr})",
        },
    )
    return merged.select(
        *indicators_raw.drop(*_PROVENANCE_DEFAULTS).columns, *_PROVENANCE_DEFAULTS
    )


def compact_indicators(warehouse: Warehouse) -> int:
    """Rewrite the raw table without duplicates and return the remaining row count."""
    table = warehouse.table(RAW, INDICATORS_RAW)
    _quarantine_keyless_rows(warehouse, table)
    batch = table.stage(deduplicate_indicators(table.read()))
    table.replace(batch)
    log.info("%s: compacted to %d rows", table.name, batch.rows)
    return batch.rows


def upsert_records(warehouse: Warehouse, records: DataFrame) -> UpsertReport:
    """Deduplicate the table and upsert polled records, updating rows only from newer records."""
    table = warehouse.table(RAW, INDICATORS_RAW)
    indicators_raw = table.read()
    polled = get_current_records(records).selectExpr(
        *INDICATOR_KEY, *(f"{column} AS polled_{column}" for column in INDICATORS)
    )
    # For each indicator, null out the polled record if the existing row is at least as recent.
    new_record_exprs = (
        f"IF(polled_{column}.fetched_at <= {LOADED_AT}, NULL, polled_{column}) AS new_{column}"
        for column in INDICATORS
    )
    changed_at = (
        f"greatest({', '.join(f'new_{column}.fetched_at' for column in INDICATORS)})"
    )
    update_exprs = {
        "country_name": f"coalesce(new_{COUNTRY_NAME_INDICATOR}.country_name, country_name)",
        **{column: f"coalesce(new_{column}.value, {column})" for column in INDICATORS},
        LOADED_AT: f"coalesce({changed_at}, {LOADED_AT})",
    }
    metrics = Observation()
    merged = (
        deduplicate_indicators(indicators_raw)
        .join(polled, INDICATOR_KEY, "full")
        .selectExpr("*", *new_record_exprs)
        .observe(
            metrics,
            F.expr(f"count_if({LOADED_AT} IS NULL) AS rows_inserted"),
            F.expr(f"count_if({changed_at} > {LOADED_AT}) AS rows_updated"),
            F.expr(f"count_if({changed_at} IS NULL) AS rows_unchanged"),
        )
        .selectExpr(
            *(
                f"{update_exprs.get(column, column)} AS {column}"
                for column in indicators_raw.columns
            )
        )
    )
    _quarantine_keyless_rows(warehouse, table)
    table.replace(merged)

    report = UpsertReport(**metrics.get)
    log.info("%s: %s", table.name, report)
    return report


def _quarantine_keyless_rows(warehouse: Warehouse, table: Table) -> None:
    """Quarantine the null-key rows that deduplication would drop, once per table version."""
    keyless = (
        table.read()
        .filter(f"NOT {keys_not_null_sql(INDICATOR_KEY)}")
        .drop(*_PROVENANCE_DEFAULTS)
    )
    quarantine = warehouse.table(RAW, KEYLESS_ROWS)
    marker = table.version_mark()
    if quarantine.exists() and not {*keyless.columns} <= {*quarantine.read().columns}:
        # Evolve the schema for a newly added indicator. The column reads as null in older files.
        quarantine.replace_paths(quarantine.folders(), keyless.schema)
    quarantine.append(keyless, marker)
