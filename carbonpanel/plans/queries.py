"""Pipelines exposed as queries. Each runs in a sandbox warehouse and returns a table or summary."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from carbonpanel.functions.rules import energy_profile
from carbonpanel.ingest.co2 import refresh_co2
from carbonpanel.ingest.landed import register_raw_tables, create_sandbox_warehouse
from carbonpanel.models import graph
from carbonpanel.models.intermediate import create_profile_model
from carbonpanel.models.marts import (
    FCT_CO2_EMISSIONS,
    FCT_COUNTRY_RANKING,
    FCT_EMISSIONS_TREND,
)
from carbonpanel.operators.bounded import create_small_df
from carbonpanel.plans import summaries
from carbonpanel.plans.build import (
    build_gated,
    build_models,
    check_models,
    count_rows,
    roll_out_model_change,
)
from carbonpanel.plans.catalog import publish_catalog
from carbonpanel.plans.comparison import compare_targets
from carbonpanel.plans.daily import (
    LOAD_INDICATORS,
    SourceInputs,
    run_daily,
    run_loads,
    run_ungated,
)
from carbonpanel.plans.quarantine import build_with_quarantine
from carbonpanel.plans.refresh import refresh_revised_countries
from carbonpanel.plans.steps import RunStopped
from carbonpanel.sources.tables import (
    CO2_CSV_LINES,
    CO2_REVISIONS,
    DEFAULT_RUN_TIME,
    INDICATOR_PAGES,
    INDICATORS_RAW,
    read_landed,
)
from carbonpanel.storage.scratch import materialize
from carbonpanel.storage.warehouse import DEV, PROD, RAW, STAGING, Warehouse

# Queries are interactive, so failed steps are retried without a delay.
_NO_PAUSE = timedelta(0)


def daily_run(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the full daily job in an empty warehouse and summarize what was built or skipped."""
    warehouse = Warehouse.sandbox(spark, PROD)
    report = run_daily(
        warehouse, _read_source_inputs(spark, data_dir), run_time, _NO_PAUSE
    )
    return summaries.summarize_by_relation(warehouse, report)


def daily_run_resume(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the trend mart from a daily job that is stopped and resumed twice.

    The job stops after the source loads and again after the fact table is built.
    """
    warehouse = Warehouse.sandbox(spark, PROD)
    inputs = _read_source_inputs(spark, data_dir)
    for stop_after in (LOAD_INDICATORS, FCT_CO2_EMISSIONS.name, None):
        with suppress(RunStopped):
            run_daily(warehouse, inputs, run_time, _NO_PAUSE, stop_after)
    trend = FCT_EMISSIONS_TREND.relation(warehouse)
    return (
        trend.read()
        if trend.exists()
        else graph.create_empty_model_df(spark, trend.name)
    )


def full_run_ungated(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run all loads, models and checks without quality gates, and return the ranking mart."""
    warehouse = create_sandbox_warehouse(spark, data_dir, INDICATORS_RAW)
    run_ungated(warehouse, _read_source_inputs(spark, data_dir), run_time)
    return FCT_COUNTRY_RANKING.relation(warehouse).read()


def model_build_and_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all eight models in dev and return each model's row count and check results."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *graph.SOURCES)
    build_models(warehouse, DEFAULT_RUN_TIME)
    return summaries.summarize_by_model(warehouse, check_models(warehouse))


def gated_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a build with quality gates and report which layers passed, failed or were skipped."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *graph.SOURCES, target=PROD)
    return summaries.summarize_by_layer(
        warehouse, build_gated(warehouse, DEFAULT_RUN_TIME)
    )


def selected_model_rebuild(
    spark: SparkSession, data_dir: str, selector: str = FCT_CO2_EMISSIONS.name
) -> DataFrame:
    """Return each model's row count before and after a CO2 reload and a selective rebuild."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *graph.SOURCES)
    model_names = build_models(warehouse, DEFAULT_RUN_TIME)
    counts_before = count_rows(warehouse, model_names)
    refresh_co2(
        warehouse, read_landed(spark, data_dir, CO2_CSV_LINES), DEFAULT_RUN_TIME
    )
    rebuilt_names = build_models(warehouse, DEFAULT_RUN_TIME, selector)
    counts_after = count_rows(warehouse, model_names)
    return create_small_df(
        spark,
        (
            (name, name in rebuilt_names, counts_before[name], counts_after[name])
            for name in model_names
        ),
        "model STRING, rebuilt BOOLEAN, rows_before BIGINT, rows_after BIGINT",
    )


def quarantine_build(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the fact table after quarantining invalid and conflicting rows to pass all checks."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *graph.SOURCES)
    report = build_with_quarantine(warehouse, run_time)
    if not report.passed:
        raise RuntimeError(f"checks still fail after the quarantine: {report.failed}")
    return FCT_CO2_EMISSIONS.relation(warehouse).read()


def trend_incremental_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the previous day's trend mart, incrementally refreshed for the revised countries."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *graph.SOURCES)
    build_models(
        warehouse, run_time - timedelta(days=1), f"+{FCT_EMISSIONS_TREND.name}"
    )
    refresh_revised_countries(
        warehouse, read_landed(spark, data_dir, CO2_REVISIONS), run_time
    )
    return FCT_EMISSIONS_TREND.relation(warehouse).read()


def catalog_and_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every source and model column, with descriptions, checks, sizes and lineage."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *graph.SOURCES, target=PROD)
    build_models(warehouse, DEFAULT_RUN_TIME)
    return publish_catalog(warehouse).read()


def model_change_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts by year and energy class before and after a profile model change.

    The changed model classifies a null share as 'unknown'.
    """
    warehouse = create_sandbox_warehouse(spark, data_dir, *graph.SOURCES)
    build_models(warehouse, DEFAULT_RUN_TIME)
    changed_model = create_profile_model(
        lambda pct: f"IF({pct} IS NULL, 'unknown', {energy_profile(pct)})"
    )
    affected_names = [model.name for model in graph.select(f"{changed_model.name}+")]
    before_df = materialize(
        summaries.count_by_energy_class(warehouse, affected_names, "rows_before")
    )
    rebuilt_names = roll_out_model_change(warehouse, DEFAULT_RUN_TIME, changed_model)
    after_df = summaries.count_by_energy_class(warehouse, rebuilt_names, "rows_after")
    joined_df = before_df.join(
        after_df, ["model", "reference_year", "energy_profile"], "full"
    )
    return joined_df.fillna(0, ["rows_before", "rows_after"])


def mart_target_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and columns where dev marts built from new CO2 data differ from prod."""
    prod = create_sandbox_warehouse(spark, data_dir, *graph.SOURCES, target=PROD)
    build_models(prod, DEFAULT_RUN_TIME)
    refresh_co2(prod, read_landed(spark, data_dir, CO2_CSV_LINES), DEFAULT_RUN_TIME)
    build_models(prod.beside(DEV), DEFAULT_RUN_TIME)
    return compare_targets(prod).read()


def raw_namespace_isolation(
    spark: SparkSession,
    data_dir: str,
    live_namespace: str = RAW,
    trial_namespace: str = "raw_trial",
) -> DataFrame:
    """Load both sources into a trial namespace and compare coverage with the live namespace.

    The summary covers the raw tables in both namespaces and the live staging views.
    """
    live = Warehouse.sandbox(spark).beside(raw_namespace=live_namespace)
    register_raw_tables(live, data_dir, *graph.SOURCES)
    views = build_models(live, DEFAULT_RUN_TIME, STAGING)
    trial = live.beside(raw_namespace=trial_namespace)
    run_loads(trial, _read_source_inputs(spark, data_dir), DEFAULT_RUN_TIME)
    return summaries.summarize_coverage(live, "live", [*graph.SOURCES, *views]).union(
        summaries.summarize_coverage(trial, "trial", graph.SOURCES)
    )


def _read_source_inputs(spark: SparkSession, data_dir: str) -> SourceInputs:
    return SourceInputs(
        read_landed(spark, data_dir, CO2_CSV_LINES),
        read_landed(spark, data_dir, INDICATOR_PAGES),
    )
