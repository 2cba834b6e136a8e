"""Queries that run each stream to completion over a landed table in a sandbox warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbonpanel.ingest.landed import create_sandbox_warehouse
from carbonpanel.sources.tables import landed_path
from carbonpanel.streaming.jobs import STREAMS, StreamJob


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage incoming CO2 CSV lines exactly once."""
    return _run_stream_to_completion(spark, data_dir, STREAMS["csv_ingest"])


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten indicator responses as they arrive, without waiting for the fetch to complete."""
    return _run_stream_to_completion(spark, data_dir, STREAMS["page_ingest"])


def stream_indicators_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per indicator, country and year, handling duplicate and late data."""
    return _run_stream_to_completion(spark, data_dir, STREAMS["indicators_current"])


def stream_hourly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null values, invalid keys and out-of-range values in the record feed per hour."""
    return _run_stream_to_completion(spark, data_dir, STREAMS["hourly_quality"])


def stream_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the renewable share restatements that changed a country-year's energy profile."""
    return _run_stream_to_completion(spark, data_dir, STREAMS["profile_changes"])


def stream_revisions_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build current fact rows from CO2 revisions, classified using the stored indicators."""
    return _run_stream_to_completion(spark, data_dir, STREAMS["revisions_to_fact"])


def stream_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global total and top emitter per year, applying corrections and withdrawals."""
    return _run_stream_to_completion(spark, data_dir, STREAMS["yearly_totals"])


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, job: StreamJob
) -> DataFrame:
    warehouse = create_sandbox_warehouse(spark, data_dir, *job.raw_tables)
    job.start(warehouse, landed_path(data_dir, job.feed)).awaitTermination()
    return job.result(warehouse)
