"""Ingestion jobs exposed as queries over a landing directory. Writes go to a sandbox warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carbonpanel.ingest import co2, history, indicators, upkeep, watermark
from carbonpanel.ingest.landed import create_sandbox_warehouse
from carbonpanel.ingest.onboarding import onboard_indicator
from carbonpanel.operators.bounded import create_small_df
from carbonpanel.sources import co2_csv
from carbonpanel.sources.pages import extract_paginated_records
from carbonpanel.sources.records import get_current_values
from carbonpanel.sources.tables import (
    CO2_CSV_LINES,
    CO2_RAW,
    CO2_REVISIONS,
    DEFAULT_RUN_TIME,
    INDICATOR_PAGES,
    INDICATOR_RECORDS,
    INDICATORS_RAW,
    SCHEMAS,
    landed_path,
    read_landed,
)
from carbonpanel.storage.files import Folder
from carbonpanel.storage.warehouse import RAW, Warehouse


def co2_full_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the raw CO2 table after a full refresh, excluding regions and malformed lines."""
    warehouse = Warehouse.sandbox(spark)
    co2.refresh_co2(warehouse, read_landed(spark, data_dir, CO2_CSV_LINES), run_time)
    return warehouse.table(RAW, CO2_RAW).read()


def co2_revisions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw CO2 table after merging revisions as inserts, updates and deletes."""
    warehouse = create_sandbox_warehouse(spark, data_dir, CO2_RAW)
    co2.merge_revisions(warehouse, read_landed(spark, data_dir, CO2_REVISIONS))
    return warehouse.table(RAW, CO2_RAW).read()


def co2_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that loading the new CSV release would add, remove or revise."""
    parsed = co2_csv.parse_lines(read_landed(spark, data_dir, CO2_CSV_LINES))
    return history.diff_releases(
        read_landed(spark, data_dir, CO2_RAW),
        parsed.filter(f"outcome = '{co2_csv.LOADED}'"),
    )


def co2_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version of the CO2 value per country and year, with its validity period."""
    warehouse = create_sandbox_warehouse(spark, data_dir, CO2_RAW)
    revisions = read_landed(spark, data_dir, CO2_REVISIONS)
    return history.publish_version_history(warehouse, revisions).read()


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per observation, stopping each fetch at its last or first invalid page."""
    observations = extract_paginated_records(
        read_landed(spark, data_dir, INDICATOR_PAGES)
    )
    position_columns = ("fetch_id", "page_no", "position")
    return observations.selectExpr(
        *position_columns,
        "indicator_code",
        "country_code",
        "country_name",
        "year",
        "value",
    )


def load_watermark(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the next indicator load plan and the number of existing rows it would refetch."""
    if Folder(spark, landed_path(data_dir, INDICATORS_RAW)).exists():
        indicators_raw = read_landed(spark, data_dir, INDICATORS_RAW)
    else:
        indicators_raw = create_small_df(spark, [], SCHEMAS[INDICATORS_RAW])
    return watermark.describe_next_load(indicators_raw, run_time.year)


def indicators_first_load(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the raw indicator table after the initial daily load into an empty warehouse."""
    warehouse = Warehouse.sandbox(spark)
    indicators.load_indicators(
        warehouse, read_landed(spark, data_dir, INDICATOR_PAGES), run_time
    )
    return indicators.read_stored_indicators(warehouse)


def indicators_incremental_load(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the raw indicator table after appending years past the lowest country watermark."""
    warehouse = create_sandbox_warehouse(spark, data_dir, INDICATORS_RAW)
    indicators.load_indicators(
        warehouse, read_landed(spark, data_dir, INDICATOR_PAGES), run_time
    )
    return indicators.read_stored_indicators(warehouse)


def indicators_per_country_load(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the rows appended by an incremental load with per-country watermarks."""
    warehouse = create_sandbox_warehouse(spark, data_dir, INDICATORS_RAW)
    responses = read_landed(spark, data_dir, INDICATOR_PAGES)
    return indicators.load_per_country(warehouse, responses, run_time)


def indicators_year_backfill(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    years: tuple[int, int] = (2015, 2021),
) -> DataFrame:
    """Return the raw indicator table after backfilling past years that incremental loads skip."""
    warehouse = create_sandbox_warehouse(spark, data_dir, INDICATORS_RAW)
    responses = read_landed(spark, data_dir, INDICATOR_PAGES)
    indicators.backfill_years(warehouse, responses, years, run_time)
    return indicators.read_stored_indicators(warehouse)


def indicators_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw indicator table after compacting it to one row per country and year."""
    warehouse = create_sandbox_warehouse(spark, data_dir, INDICATORS_RAW)
    upkeep.compact_indicators(warehouse)
    return indicators.read_stored_indicators(warehouse)


def indicators_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw indicator table after upserting the polled records by country and year."""
    warehouse = create_sandbox_warehouse(spark, data_dir, INDICATORS_RAW)
    upkeep.upsert_records(warehouse, read_landed(spark, data_dir, INDICATOR_RECORDS))
    return indicators.read_stored_indicators(warehouse)


def indicator_records_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the record feed to one row per country and year with each indicator's latest value."""
    return get_current_values(read_landed(spark, data_dir, INDICATOR_RECORDS))


def indicator_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicator values that changed between consecutive loads."""
    return history.find_restatements(read_landed(spark, data_dir, INDICATORS_RAW))


def indicator_onboarding(
    spark: SparkSession,
    data_dir: str,
    code: str = "ZZ.GRID.LOSS.ZS",
    column: str = "grid_loss_pct",
) -> DataFrame:
    """Return the raw indicator table after adding a sixth indicator and backfilling its history."""
    warehouse = create_sandbox_warehouse(spark, data_dir, INDICATORS_RAW)
    responses = read_landed(spark, data_dir, INDICATOR_PAGES)
    onboard_indicator(warehouse, responses, code, column, DEFAULT_RUN_TIME)
    return indicators.read_stored_indicators(warehouse)
