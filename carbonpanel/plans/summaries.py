"""Summaries of a run's results by relation, model or layer."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonpanel.models import graph
from carbonpanel.models.definition import CountedViewModel
from carbonpanel.operators.bounded import create_small_df
from carbonpanel.operators.merging import union_all
from carbonpanel.plans.build import CheckReport, count_rows
from carbonpanel.sources.tables import LOADED_AT
from carbonpanel.storage.warehouse import MODEL_LAYERS, RAW, Warehouse


def summarize_by_relation(warehouse: Warehouse, report: CheckReport) -> DataFrame:
    """Return the status of each raw table and model, with row and failure counts if built."""
    row_counts = count_rows(warehouse, graph.SOURCES) | report.row_counts
    rows = [(name, RAW, "built", row_counts[name], 0, 0) for name in graph.SOURCES]
    for model in graph.select():
        model_report = report.of(model.name)
        outcome = ("skipped", None, None, None)
        if model_report.results:
            outcome = (
                "built",
                row_counts[model.name],
                len(model_report.failed),
                model_report.failures,
            )
        rows.append((model.name, model.layer, *outcome))
    return create_small_df(
        warehouse.spark,
        rows,
        "relation STRING, layer STRING, status STRING, "
        "row_count BIGINT, failed_checks BIGINT, failures BIGINT",
    )


def summarize_by_model(warehouse: Warehouse, report: CheckReport) -> DataFrame:
    """Return the namespace, materialization, row count and check counts of each checked model."""
    rows = []
    for name, row_count in report.row_counts.items():
        relation = graph.relation(warehouse, name)
        model_report = report.of(name)
        counts = (row_count, len(model_report.results), len(model_report.failed))
        rows.append((name, relation.namespace, relation.KIND, *counts))
    return create_small_df(
        warehouse.spark,
        rows,
        "model STRING, namespace STRING, materialization STRING, "
        "row_count BIGINT, checks BIGINT, failed_checks BIGINT",
    )


def summarize_by_layer(warehouse: Warehouse, report: CheckReport) -> DataFrame:
    """Return each layer's status (passed, failed or skipped) with its build and check counts."""
    rows = []
    for position, layer in enumerate(MODEL_LAYERS, start=1):
        layer_report = report.of(layer)
        status = "passed" if layer_report.passed else "failed"
        build_counts = (
            len(layer_report.row_counts),
            sum(layer_report.row_counts.values()),
        )
        check_counts = (
            len(layer_report.results),
            len(layer_report.failed),
            layer_report.failures,
        )
        rows.append(
            (
                layer,
                position,
                status if layer_report.results else "skipped",
                *build_counts,
                *check_counts,
            )
        )
    return create_small_df(
        warehouse.spark,
        rows,
        "layer STRING, position INT, status STRING, models_built BIGINT, row_count BIGINT, "
        "checks_run BIGINT, failed_checks BIGINT, failures BIGINT",
    )


def count_by_energy_class(
    warehouse: Warehouse, model_names: Iterable[str], count_column: str
) -> DataFrame:
    """Count each published model's rows by year and energy class, aliased as `count_column`."""
    return union_all(
        graph.get_input_relation(warehouse, name)
        .read()
        .withColumnRenamed("profile_year", "reference_year")
        .groupBy(F.lit(name).alias("model"), "reference_year", "energy_profile")
        .agg(_row_count(name).alias(count_column))
        for name in model_names
    )


def _row_count(model_name: str) -> Column:
    """Return the row count aggregate. Counted views sum `copies` to avoid expanding duplicates."""
    is_counted_view = isinstance(graph.MODELS.get(model_name), CountedViewModel)
    return F.sum("copies") if is_counted_view else F.count("*")


def summarize_coverage(
    warehouse: Warehouse, role: str, relation_names: Iterable[str]
) -> DataFrame:
    """Summarize rows, countries, years and last load time of raw or staged catalog relations."""
    return union_all(
        warehouse.spark.table(graph.relation(warehouse, name).sql_name)
        .withColumnsRenamed({"iso_code": "country_code", "reference_year": "year"})
        .selectExpr(
            f"'{role}' AS role",
            f"'{name}' AS relation",
            "count(1) AS row_count",
            "count(DISTINCT country_code) AS countries",
            "min(year) AS first_year",
            "max(year) AS last_year",
            f"max({LOADED_AT}) AS last_loaded_at",
        )
        for name in relation_names
    )
