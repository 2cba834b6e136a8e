"""Pipelines from landed files to marts: the quality-gated daily job and an ungated ad hoc run."""

from __future__ import annotations

from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime, time, timedelta

from pyspark.sql import DataFrame

from carbonpanel.functions.clock import make_run_id
from carbonpanel.ingest.co2 import refresh_co2
from carbonpanel.ingest.indicators import load_indicators, read_stored_indicators
from carbonpanel.models.graph import MODELS
from carbonpanel.plans.build import (
    GATES,
    CheckReport,
    build_gated,
    build_models,
    check_models,
)
from carbonpanel.plans.catalog import publish_catalog
from carbonpanel.plans.steps import ResumableStepRunner, StepRunner, Step
from carbonpanel.sources.co2_csv import CURRENT_CSV_SCHEMA, CsvSchema
from carbonpanel.sources.tables import INDICATORS_RAW
from carbonpanel.storage.warehouse import RAW, Warehouse

LOAD_CO2 = "load_co2"
LOAD_INDICATORS = "load_indicators"
PUBLISH_CATALOG = "publish_catalog"
STEP_NAMES = (LOAD_CO2, LOAD_INDICATORS, *MODELS, *GATES.values(), PUBLISH_CATALOG)

# The job should be scheduled once a day at this time.
SCHEDULED_AT = time(6, tzinfo=UTC)


@dataclass(frozen=True)
class SourceInputs:
    """The raw input from both sources for one run."""

    co2_lines: DataFrame
    indicator_responses: DataFrame
    co2_layout: CsvSchema = field(default_factory=lambda: CURRENT_CSV_SCHEMA)


def last_scheduled_time(now: datetime) -> datetime:
    """Return the latest scheduled run time, shared by all attempts until the next run is due."""
    scheduled_today = datetime.combine(now.astimezone(UTC), SCHEDULED_AT)
    return (
        scheduled_today
        if scheduled_today <= now
        else scheduled_today - timedelta(days=1)
    )


def run_daily(
    warehouse: Warehouse,
    inputs: SourceInputs,
    run_time: datetime,
    retry_pause: timedelta | None = None,
    stop_after: str | None = None,
) -> CheckReport:
    """Load both sources, build and check each layer, and publish the catalog if all checks pass.

    A run is identified by its target, raw namespace and run time. Resuming after a crash or a
    `stop_after` skips completed steps and produces the same tables as an uninterrupted run.
    """
    journal_root = warehouse.root / "runs" / warehouse.target / warehouse.raw_namespace
    runner = ResumableStepRunner(
        journal_root / make_run_id(run_time), retry_pause, stop_after
    )
    runner.run(*_create_load_steps(warehouse, inputs, run_time))
    report = build_gated(warehouse, run_time, runner)
    if report.passed:
        row_counts = report.row_counts
        runner.run(
            Step(PUBLISH_CATALOG, lambda: publish_catalog(warehouse, row_counts).name)
        )
    return report


def run_ungated(
    warehouse: Warehouse, inputs: SourceInputs, run_time: datetime
) -> CheckReport:
    """Load both sources, build all models, then run the checks. Failed checks cause no rollback."""
    run_loads(warehouse, inputs, run_time)
    build_models(warehouse, run_time)
    return check_models(warehouse)


def run_loads(warehouse: Warehouse, inputs: SourceInputs, run_time: datetime) -> None:
    """Load both sources in parallel into the warehouse's raw namespace."""
    StepRunner(warehouse.spark).run(*_create_load_steps(warehouse, inputs, run_time))


def _create_load_steps(
    warehouse: Warehouse, inputs: SourceInputs, run_time: datetime
) -> tuple[Step, Step]:
    def ingest_co2() -> dict:
        return asdict(
            refresh_co2(warehouse, inputs.co2_lines, run_time, inputs.co2_layout)
        )

    def ingest_indicators() -> dict:
        report = load_indicators(warehouse, inputs.indicator_responses, run_time)
        # An empty initial load writes nothing, but the models still need the table to exist.
        table = warehouse.table(RAW, INDICATORS_RAW)
        if not table.exists():
            table.replace(read_stored_indicators(warehouse))
        return asdict(report)

    return (
        Step(LOAD_CO2, ingest_co2, retries=2),
        Step(LOAD_INDICATORS, ingest_indicators, retries=5, pause=timedelta(minutes=2)),
    )
