"""CLI command handlers. Docstrings are used as help text and return values as exit codes."""

from __future__ import annotations

import logging
from argparse import Namespace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from carbonpanel.ingest import co2, indicators, upkeep
from carbonpanel.ingest.history import publish_version_history
from carbonpanel.ingest.landed import register_raw_tables
from carbonpanel.ingest.onboarding import onboard_indicator
from carbonpanel.models import graph
from carbonpanel.models.panel import publish_panel
from carbonpanel.plans.build import CheckReport, build_gated, build_models, check_models
from carbonpanel.plans.catalog import publish_catalog
from carbonpanel.plans.comparison import compare_targets
from carbonpanel.plans.daily import (
    SourceInputs,
    last_scheduled_time,
    run_daily,
    run_ungated,
)
from carbonpanel.plans.quarantine import build_with_quarantine
from carbonpanel.plans.refresh import refresh_revised_countries
from carbonpanel.plans.steps import RunStopped
from carbonpanel.quality.failures import publish_range_failures
from carbonpanel.quality.freshness import ERROR, check_source_freshness
from carbonpanel.queries import QUERIES
from carbonpanel.sources import co2_csv, pages, tables
from carbonpanel.storage.warehouse import Warehouse
from carbonpanel.streaming.jobs import STREAMS

log = logging.getLogger(__name__)

OK, FAILED = 0, 1


def daily(spark: SparkSession, options: Namespace) -> int:
    """Load both sources, then build and check layer by layer. Run it again to resume."""
    run_time = options.run_time or last_scheduled_time(datetime.now(UTC))
    retry_delay = (
        None if options.retry_pause is None else timedelta(seconds=options.retry_pause)
    )
    warehouse = _open_warehouse(spark, options)
    inputs = _read_delivery(spark, options)
    try:
        return _verdict(
            run_daily(warehouse, inputs, run_time, retry_delay, options.stop_after)
        )
    except RunStopped as exc:
        log.info("%s; resume with --run-time %s", exc, run_time.isoformat())
        return OK


def run(spark: SparkSession, options: Namespace) -> int:
    """Load both sources, build all models, and only then run all checks."""
    warehouse = _open_warehouse(spark, options)
    inputs = _read_delivery(spark, options)
    return _verdict(run_ungated(warehouse, inputs, _run_time(options)))


def load_co2(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the raw CO2 table with a downloaded CSV."""
    lines, csv_schema = _read_co2_download(spark, options)
    co2.refresh_co2(
        _open_warehouse(spark, options), lines, _run_time(options), csv_schema
    )


def load_indicators(spark: SparkSession, options: Namespace) -> None:
    """Create the raw indicator table, or append its missing years."""
    loader = (
        indicators.load_per_country
        if options.per_country
        else indicators.load_indicators
    )
    loader(
        _open_warehouse(spark, options),
        _read_responses(spark, options),
        _run_time(options),
    )


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Replace a range of years in the raw indicator table."""
    year_range = (options.first_year, options.last_year)
    warehouse = _open_warehouse(spark, options)
    responses = _read_responses(spark, options)
    indicators.backfill_years(warehouse, responses, year_range, _run_time(options))


def add_indicator(spark: SparkSession, options: Namespace) -> None:
    """Add an indicator column to the raw table and backfill its history."""
    warehouse = _open_warehouse(spark, options)
    responses = _read_responses(spark, options)
    onboard_indicator(
        warehouse, responses, options.code, options.column, _run_time(options)
    )


def adopt(spark: SparkSession, options: Namespace) -> None:
    """Register the two raw tables from a landing directory."""
    register_raw_tables(
        _open_warehouse(spark, options), options.data_dir, *graph.SOURCES
    )


def merge_revisions(spark: SparkSession, options: Namespace) -> None:
    """Merge updates, inserts and deletes into the raw CO2 table."""
    warehouse = _open_warehouse(spark, options)
    revisions = tables.read_parquet(spark, options.revisions, tables.CO2_REVISIONS)
    if options.refresh_marts:
        refresh_revised_countries(warehouse, revisions, _run_time(options))
    else:
        co2.merge_revisions(warehouse, revisions)


def history(spark: SparkSession, options: Namespace) -> None:
    """Publish the CO2 version history with validity periods. Run it before merging revisions."""
    revisions = tables.read_parquet(spark, options.revisions, tables.CO2_REVISIONS)
    publish_version_history(_open_warehouse(spark, options), revisions)


def upsert(spark: SparkSession, options: Namespace) -> None:
    """Upsert polled records into the raw indicator table by country and year."""
    records = tables.read_parquet(spark, options.records, tables.INDICATOR_RECORDS)
    upkeep.upsert_records(_open_warehouse(spark, options), records)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate the raw indicator table to one row per country and year."""
    upkeep.compact_indicators(_open_warehouse(spark, options))


def build(spark: SparkSession, options: Namespace) -> None:
    """Publish all models, or the selected ones, without checking them."""
    build_models(
        _open_warehouse(spark, options), _run_time(options), *options.selectors
    )


def check(spark: SparkSession, options: Namespace) -> int:
    """Run the declared data quality checks on all published models, or on the selected ones."""
    warehouse = _open_warehouse(spark, options)
    report = check_models(warehouse, *options.selectors)
    if options.store_failures:
        publish_range_failures(warehouse, _run_time(options))
    return _verdict(report)


def gated_build(spark: SparkSession, options: Namespace) -> int:
    """Build and check layer by layer, and stop at the first layer that fails."""
    return _verdict(build_gated(_open_warehouse(spark, options), _run_time(options)))


def quarantine_build(spark: SparkSession, options: Namespace) -> int:
    """Quarantine invalid and conflicting source rows, then build and check all models."""
    return _verdict(
        build_with_quarantine(_open_warehouse(spark, options), _run_time(options))
    )


def diff_targets(spark: SparkSession, options: Namespace) -> None:
    """Compare the built dev marts with prod and store which rows and columns differ."""
    compare_targets(_open_warehouse(spark, options))


def freshness(spark: SparkSession, options: Namespace) -> int:
    """Check the freshness of each raw table."""
    warehouse = _open_warehouse(spark, options)
    raw_tables = {
        name: graph.relation(warehouse, name).read() for name in graph.SOURCES
    }
    report = check_source_freshness(raw_tables, _run_time(options))
    report.show(truncate=False)
    return OK if report.filter(f"status = '{ERROR}'").isEmpty() else FAILED


def panel(spark: SparkSession, options: Namespace) -> None:
    """Publish the mart with exactly one row per country and year."""
    publish_panel(_open_warehouse(spark, options))


def catalog(spark: SparkSession, options: Namespace) -> None:
    """Publish the catalog of sources and models, with columns, checks, sizes and lineage."""
    publish_catalog(_open_warehouse(spark, options))


def unused_folders(spark: SparkSession, options: Namespace) -> None:
    """List the data directories that are no longer referenced by any table."""
    for path in _open_warehouse(spark, options).unused_folders():
        print(path)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Stream incoming Parquet files from a directory to update a live table."""
    job = STREAMS[options.name]
    job.start(
        _open_warehouse(spark, options), options.feed, options.interval
    ).awaitTermination()


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL query over the warehouse's tables and views."""
    _open_warehouse(spark, options)
    _write_or_show(spark.sql(options.statement), options)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query over a directory of landed tables."""
    _write_or_show(QUERIES[options.name](spark, options.data_dir), options)


def _open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse.open(
        spark, options.warehouse, options.target, options.suffix, options.raw_namespace
    )


def _run_time(options: Namespace) -> datetime:
    return options.run_time or datetime.now(UTC)


def _read_co2_download(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, co2_csv.CsvSchema]:
    if options.csv_lines:
        lines = tables.read_parquet(spark, options.csv_lines, tables.CO2_CSV_LINES)
        return lines, co2_csv.CURRENT_CSV_SCHEMA
    lines = co2_csv.read_csv_files(spark, options.csv_files)
    return lines, co2_csv.read_csv_schema(spark, options.csv_files)


def _read_responses(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.responses:
        return tables.read_parquet(spark, options.responses, tables.INDICATOR_PAGES)
    return pages.read_page_files(spark, options.page_files)


def _read_delivery(spark: SparkSession, options: Namespace) -> SourceInputs:
    lines, csv_schema = _read_co2_download(spark, options)
    return SourceInputs(lines, _read_responses(spark, options), csv_schema)


def _verdict(report: CheckReport) -> int:
    return OK if report.passed else FAILED


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)
