"""Build models into a warehouse and check them, with optional quality gates between layers."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from carbonpanel.models import graph
from carbonpanel.models.definition import Model, RowCounts
from carbonpanel.operators.merging import union_all
from carbonpanel.plans.steps import StepRunner, Step
from carbonpanel.quality.checks import evaluate_checks
from carbonpanel.quality.screening import revalidate_if_stale
from carbonpanel.storage.scratch import ScratchScope
from carbonpanel.storage.warehouse import MODEL_LAYERS, Warehouse

log = logging.getLogger(__name__)

# The name of each layer's quality gate step.
GATES = {layer: f"check_{layer}" for layer in MODEL_LAYERS}


class CheckResult(NamedTuple):
    model: str
    column_name: str
    check_name: str
    failures: int
    passed: bool
    rows_checked: int


@dataclass(frozen=True)
class CheckReport:
    """The results of the checks that ran. Models downstream of a failed quality gate have none."""

    results: Sequence[CheckResult]

    def of(self, selector: str) -> CheckReport:
        """Return the report filtered to the selected layer or model."""
        names = {model.name for model in graph.select(selector)}
        return CheckReport([result for result in self.results if result.model in names])

    @property
    def failed(self) -> list[CheckResult]:
        return [result for result in self.results if not result.passed]

    @property
    def passed(self) -> bool:
        return not self.failed

    @property
    def failures(self) -> int:
        return sum(result.failures for result in self.results)

    @property
    def row_counts(self) -> dict[str, int]:
        return {result.model: result.rows_checked for result in self.results}


def build_models(
    warehouse: Warehouse,
    run_time: datetime,
    *selectors: str,
    runner: StepRunner | None = None,
) -> list[str]:
    """Publish only the selected models (all by default) and return their names."""
    return publish_models(warehouse, run_time, graph.select(*selectors), runner)


def roll_out_model_change(
    warehouse: Warehouse, run_time: datetime, changed_model: Model
) -> list[str]:
    """Publish a model's new definition, rebuild downstream models, and return all rebuilt names."""
    affected_models = graph.select(f"{changed_model.name}+")
    models = [
        changed_model if model.name == changed_model.name else model
        for model in affected_models
    ]
    rebuilt_names = publish_models(warehouse, run_time, models)
    log.info(
        "the change to %s rebuilt %s", changed_model.name, ", ".join(rebuilt_names)
    )
    return rebuilt_names


def publish_models(
    warehouse: Warehouse,
    run_time: datetime,
    models: Sequence[Model],
    runner: StepRunner | None = None,
) -> list[str]:
    """Publish `models`, which must be in dependency order, in parallel where possible.

    Rows are counted on write, so downstream models need no extra pass to count their inputs.
    """
    runner = runner or StepRunner(warehouse.spark)
    names = [model.name for model in models]
    revalidate_if_stale(
        warehouse, set().union(*map(graph.upstream, names)) - set(names)
    )
    sizes: RowCounts = {}
    for level in graph.group_by_dependency_level(models):
        steps = [
            Step(model.name, partial(_publish, warehouse, model, run_time, sizes))
            for model in level
        ]
        sizes.update(
            zip((step.name for step in steps), runner.run(*steps), strict=True)
        )
    return names


def evaluate_model_checks(warehouse: Warehouse, *selectors: str) -> DataFrame:
    """Return one `CheckResult` row per check on the selected published models (all by default)."""
    revalidate_if_stale(warehouse, graph.MODELS)
    return union_all(
        evaluate_checks(model.name, model.relation(warehouse).read(), model.checks)
        for model in graph.select(*selectors)
    )


def check_models(warehouse: Warehouse, *selectors: str) -> CheckReport:
    """Run the checks from `evaluate_model_checks` as one Spark query and log the results."""
    results_df = evaluate_model_checks(warehouse, *selectors)
    report = CheckReport([CheckResult(*row) for row in results_df.collect()])
    for result in report.results:
        level = logging.INFO if result.passed else logging.WARNING
        log.log(level, "%s.%s %s: %d failures", *result[:4])
    log.info("%d of %d checks failed", len(report.failed), len(report.results))
    return report


def count_rows(warehouse: Warehouse, names: Sequence[str]) -> dict[str, int]:
    """Return the row counts of published sources and models, using one Spark query."""
    count_dfs = [
        graph.relation(warehouse, name)
        .read()
        .selectExpr(f"'{name}' AS name", "count(1) AS rows")
        for name in names
    ]
    return dict(union_all(count_dfs).collect()) if count_dfs else {}


def build_gated(
    warehouse: Warehouse, run_time: datetime, runner: StepRunner | None = None
) -> CheckReport:
    """Build and check each layer in order, stopping at the first one that fails a check.

    The failing layer stays published for debugging. Downstream layers keep their previous data.
    """
    runner = runner or StepRunner(warehouse.spark)
    results: list[CheckResult] = []
    for layer in MODEL_LAYERS:
        build_models(warehouse, run_time, layer, runner=runner)
        (layer_results,) = runner.run(_create_gate_step(warehouse, layer))
        results += map(CheckResult._make, layer_results)
        if not CheckReport(results).passed:
            log.error("the run failed at the checks of the %s layer", layer)
            break
    return CheckReport(results)


def _create_gate_step(warehouse: Warehouse, layer: str) -> Step:
    """Create a quality gate step. A failed gate stays unfinished, so a resumed run retries it."""
    return Step(
        GATES[layer],
        lambda: check_models(warehouse, layer).results,
        is_finished=lambda results: CheckReport(results).passed,
    )


def _publish(
    warehouse: Warehouse, model: Model, run_time: datetime, sizes: RowCounts
) -> int | None:
    inputs = {name: graph.get_input_relation(warehouse, name) for name in model.inputs}
    with ScratchScope():
        row_count = model.publish(warehouse, inputs, run_time, sizes)
    log.info("published %s.%s", warehouse.namespace(model.layer), model.name)
    return row_count
