"""Add a new indicator to the raw table and backfill the history that daily loads would skip."""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from carbonpanel.functions.rules import FIRST_YEAR
from carbonpanel.ingest.indicators import (
    added_indicator_writer_id,
    indicator_records,
    get_indicator_columns,
)
from carbonpanel.operators.bounded import broadcast_if_small
from carbonpanel.sources.tables import INDICATOR_KEY, INDICATORS_RAW
from carbonpanel.storage.relations import CommitMarker
from carbonpanel.storage.scratch import ScratchScope
from carbonpanel.storage.warehouse import RAW, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OnboardingReport:
    rows_filled: int
    rows_left_null: int
    records_set_aside: int


def onboard_indicator(
    warehouse: Warehouse,
    responses: DataFrame,
    code: str,
    column: str,
    run_time: datetime,
) -> OnboardingReport:
    """Atomically add `column`, backfilled with the indicator's maximum value per country and year.

    No rows are added or otherwise modified, so the watermark is unchanged. Unmatched records go to
    `<column>_unmatched`. Later loads also populate the column. This operation is idempotent.
    """
    table = warehouse.table(RAW, INDICATORS_RAW)
    marker = CommitMarker(added_indicator_writer_id(column), code)
    indicators_raw = table.read()
    if not re.fullmatch("[a-z][a-z0-9_]*", column):
        raise ValueError(f"{column!r} is no plain column name")
    if not table.has_mark(marker) and (
        column in indicators_raw.columns or code in get_indicator_columns(table)
    ):
        raise ValueError(
            f"{table.name} already has the column {column} or the indicator {code}"
        )

    with ScratchScope():
        records = indicator_records(
            responses, (FIRST_YEAR, run_time.astimezone(UTC).year), [code]
        )
        unmatched_table = warehouse.table(RAW, f"{column}_unmatched")
        existing_keys = indicators_raw.select(INDICATOR_KEY).distinct()
        unmatched_batch = unmatched_table.stage(
            records.join(existing_keys, INDICATOR_KEY, "left_anti")
        )

        max_values = records.groupBy(INDICATOR_KEY).agg(F.max("value").alias(column))
        base_rows = indicators_raw.drop(column)
        metrics = Observation()
        batch = table.stage(
            base_rows.join(broadcast_if_small(max_values), INDICATOR_KEY, "left")
            .select(*base_rows.columns, column)
            .observe(metrics, F.count(column).alias("rows"))
        )
    unmatched_table.replace(unmatched_batch)
    table.replace(batch, mark=marker)

    rows_filled = metrics.get.get("rows", 0)
    report = OnboardingReport(
        rows_filled, batch.rows - rows_filled, unmatched_batch.rows
    )
    log.info("%s.%s: %s", table.name, column, report)
    return report
