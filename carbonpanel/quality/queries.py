"""Data quality checks and audits exposed as queries over a directory of landed tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carbonpanel.ingest.landed import create_sandbox_warehouse
from carbonpanel.models import graph
from carbonpanel.models.definition import ViewModel
from carbonpanel.models.panel import load_enriched_country_years
from carbonpanel.models.staging import STG_CO2, STG_INDICATORS
from carbonpanel.operators.merging import union_all
from carbonpanel.plans.build import build_models, evaluate_model_checks
from carbonpanel.quality import audits, deliveries, matching
from carbonpanel.quality.checks import evaluate_checks
from carbonpanel.quality.failures import publish_range_failures
from carbonpanel.quality.freshness import check_source_freshness
from carbonpanel.sources.tables import (
    CO2_CSV_LINES,
    CO2_RAW,
    DEFAULT_RUN_TIME,
    INDICATOR_PAGES,
    landed_path,
    read_landed,
)
from carbonpanel.storage.warehouse import INTERMEDIATE, MARTS, STAGING


def staging_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the staging layer's declared checks."""
    return _evaluate_view_checks(spark, data_dir, STAGING)


def intermediate_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the intermediate layer's declared checks."""
    return _evaluate_view_checks(spark, data_dir, INTERMEDIATE)


def mart_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four marts and evaluate their declared checks, including key uniqueness."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *graph.SOURCES)
    build_models(warehouse, DEFAULT_RUN_TIME)
    return evaluate_model_checks(warehouse, MARTS).drop("rows_checked")


def range_failure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the rows that fail a range check."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *graph.SOURCES)
    return publish_range_failures(warehouse, DEFAULT_RUN_TIME).read()


def source_freshness(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the freshness status of each raw table: pass, warn or error."""
    return check_source_freshness(_read_raw_tables(spark, data_dir), run_time)


def grain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate country-years per source, distinguishing exact duplicates from conflicts."""
    return union_all(
        audits.find_duplicate_keys(model.name, _staged(spark, data_dir, model))
        for model in (STG_CO2, STG_INDICATORS)
    )


def row_loss_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw CO2 rows and emissions that each filter excludes from the fact table."""
    return audits.summarize_filter_outcomes(read_landed(spark, data_dir, CO2_RAW))


def reported_ratio_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose published ratios or trade figure are inconsistent with their own totals."""
    return audits.find_inconsistent_ratios(_staged(spark, data_dir, STG_CO2))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every measure in both raw tables to help find missing data and choose bounds."""
    return audits.profile_measures(_read_raw_tables(spark, data_dir))


def country_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sources by code to find dropped regions and countries without indicators."""
    return matching.compute_code_coverage(*_read_staged_sources(spark, data_dir))


def code_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that fail to join to their indicators only because of case or whitespace."""
    return matching.find_near_match_codes(*_read_staged_sources(spark, data_dir))


def fact_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country-years whose duplicates would fan out in the fact table, without building it."""
    return matching.find_fanout_keys(*_read_staged_sources(spark, data_dir))


def indicator_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's yearly coverage of countries, population and emissions."""
    return matching.compute_indicator_completeness(
        load_enriched_country_years(spark, data_dir)
    )


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines read, rejected, dropped as regions and loaded for each landed CSV file."""
    return deliveries.count_line_outcomes(read_landed(spark, data_dir, CO2_CSV_LINES))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer CSV column types from the full download to show schema drift from the raw table."""
    landed_types = dict(spark.read.parquet(landed_path(data_dir, CO2_RAW)).dtypes)
    return deliveries.infer_csv_schema(
        read_landed(spark, data_dir, CO2_CSV_LINES), landed_types
    )


def fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each paginated fetch completed or missed pages, and count failed requests."""
    return deliveries.summarize_fetch_outcomes(
        read_landed(spark, data_dir, INDICATOR_PAGES)
    )


def _read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {source: read_landed(spark, data_dir, source) for source in graph.SOURCES}


def _staged(spark: SparkSession, data_dir: str, model: ViewModel) -> DataFrame:
    return model.apply(
        *(read_landed(spark, data_dir, source) for source in model.inputs)
    )


def _read_staged_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _staged(spark, data_dir, STG_CO2), _staged(spark, data_dir, STG_INDICATORS)


def _evaluate_view_checks(spark: SparkSession, data_dir: str, layer: str) -> DataFrame:
    model_frames = graph.load_model_frames(spark, data_dir)
    return union_all(
        evaluate_checks(model.name, model_frames.rows(model.name), model.checks).drop(
            "rows_checked"
        )
        for model in graph.select(layer)
    )
