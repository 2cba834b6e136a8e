"""A data catalog table that documents every source and model: columns, checks, size and lineage."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from carbonpanel.models import graph
from carbonpanel.models.glossary import SOURCE_DESCRIPTIONS, describe_column
from carbonpanel.operators.bounded import create_small_df
from carbonpanel.plans.build import count_rows
from carbonpanel.quality.freshness import FRESHNESS_LIMITS
from carbonpanel.sources.tables import LOADED_AT
from carbonpanel.storage.relations import Table
from carbonpanel.storage.warehouse import AUDIT, RAW, Warehouse

CATALOG = "catalog"

_CATALOG_SCHEMA = """
    relation STRING, layer STRING, namespace STRING, materialization STRING, description STRING,
    row_count BIGINT, size_bytes BIGINT, reads STRING, read_by STRING, sources STRING,
    position INT, column_name STRING, data_type STRING, column_description STRING, checks STRING
"""


def publish_catalog(
    warehouse: Warehouse, known_counts: Mapping[str, int] | None = None
) -> Table:
    """Overwrite the catalog with one row per column of each published source and model.

    Relations in `known_counts`, such as those whose checks have just run, are not counted again.
    """
    names = [
        name
        for name in (*graph.SOURCES, *graph.MODELS)
        if graph.relation(warehouse, name).exists()
    ]
    row_counts = dict(known_counts or {})
    row_counts |= count_rows(
        warehouse, [name for name in names if name not in row_counts]
    )
    entries = [
        entry
        for name in names
        for entry in _iter_catalog_rows(warehouse, name, row_counts[name])
    ]
    table = warehouse.table(AUDIT, CATALOG)
    table.replace(
        create_small_df(warehouse.spark, entries, _CATALOG_SCHEMA).coalesce(1)
    )
    return table


def _iter_catalog_rows(
    warehouse: Warehouse, name: str, row_count: int
) -> Iterator[tuple]:
    relation = graph.relation(warehouse, name)
    model = graph.MODELS.get(name)
    if model:
        checks = [(check.column, str(check)) for check in model.checks]
    else:
        checks = [(LOADED_AT, str(FRESHNESS_LIMITS[name]))]
    relation_metadata = (
        name,
        model.layer if model else RAW,
        relation.namespace,
        relation.KIND,
        model.description if model else SOURCE_DESCRIPTIONS[name],
        row_count,
        relation.size_bytes() if isinstance(relation, Table) else None,
        _join_names(model.inputs if model else ()),
        _join_names(graph.get_direct_dependents(name)),
        _join_names(graph.get_upstream_sources(name)),
    )
    for position, (column, data_type) in enumerate(relation.read().dtypes, start=1):
        column_checks = _join_names(
            check for check_column, check in checks if check_column == column
        )
        yield (
            *relation_metadata,
            position,
            column,
            data_type,
            describe_column(column),
            column_checks,
        )


def _join_names(names: Iterable[str]) -> str | None:
    return ", ".join(names) or None
