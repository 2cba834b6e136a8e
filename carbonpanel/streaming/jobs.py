"""Registry of streaming jobs and their source tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from carbonpanel.sources import tables
from carbonpanel.storage.warehouse import LIVE, Warehouse
from carbonpanel.streaming import indicators, ingest, revisions
from carbonpanel.streaming.runtime import read_parquet_stream


@dataclass(frozen=True)
class StreamJob:
    """Definition of a streaming job.

    `follow` starts a query over the source table `feed` and may also read `raw_tables`.
    `result` reads the query's current output.
    """

    feed: str
    follow: Callable[[Warehouse, DataFrame, str | None], StreamingQuery]
    result: Callable[[Warehouse], DataFrame]
    raw_tables: tuple[str, ...] = ()

    def start(
        self,
        warehouse: Warehouse,
        path: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        source_df = read_parquet_stream(
            warehouse.spark, path, self.feed, files_per_batch
        )
        return self.follow(warehouse, source_df, interval)


def _live_view_reader(name: str) -> Callable[[Warehouse], DataFrame]:
    return lambda warehouse: warehouse.view(LIVE, name).read()


STREAMS = {
    "csv_ingest": StreamJob(
        tables.CO2_CSV_LINES, ingest.stage_csv_lines, ingest.staged_rows
    ),
    "page_ingest": StreamJob(
        tables.INDICATOR_PAGES, ingest.flatten_pages, ingest.observations
    ),
    "indicators_current": StreamJob(
        tables.INDICATOR_RECORDS,
        indicators.keep_current_values,
        _live_view_reader(indicators.CURRENT_VALUES),
    ),
    "hourly_quality": StreamJob(
        tables.INDICATOR_RECORDS,
        indicators.watch_quality,
        _live_view_reader(indicators.HOURLY_QUALITY),
    ),
    "profile_changes": StreamJob(
        tables.INDICATOR_RECORDS,
        indicators.report_profile_changes,
        _live_view_reader(indicators.PROFILE_CHANGES),
    ),
    "revisions_to_fact": StreamJob(
        tables.CO2_REVISIONS,
        revisions.keep_revised_facts,
        _live_view_reader(revisions.REVISED_FACTS),
        (tables.INDICATORS_RAW,),
    ),
    "yearly_totals": StreamJob(
        tables.CO2_REVISIONS,
        revisions.keep_yearly_totals,
        _live_view_reader(revisions.YEARLY_TOTALS),
        (tables.CO2_RAW,),
    ),
}
