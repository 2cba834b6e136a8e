"""Store the rows that fail range checks so that a failed run can be diagnosed."""

from __future__ import annotations

from datetime import datetime

from carbonpanel.models import graph
from carbonpanel.operators.merging import union_all
from carbonpanel.quality.checks import find_out_of_range_rows
from carbonpanel.storage.relations import Table
from carbonpanel.storage.warehouse import AUDIT, Warehouse

RANGE_FAILURES = "range_failures"


def publish_range_failures(warehouse: Warehouse, run_time: datetime) -> Table:
    """Overwrite the audit table of rows that fail a declared range check.

    Models are recomputed from the raw tables because a failed quality gate skips downstream layers.
    Each range predicate is pushed down to the scan, so only failing rows are joined.
    """
    raw_dfs = (graph.relation(warehouse, source).read() for source in graph.SOURCES)
    model_frames = graph.ModelFrames(*raw_dfs, run_time)
    table = warehouse.table(AUDIT, RANGE_FAILURES)
    table.replace(
        union_all(
            find_out_of_range_rows(
                model.name, model_frames.rows(model.name), model.ranges
            )
            for model in graph.select()
            if model.ranges
        )
    )
    return table
