"""Copy-on-write updates that rewrite only the files containing the affected keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonpanel.storage.files import Folder
from carbonpanel.storage.relations import PendingBatch, Table


def replace_keys(
    table: Table,
    keys: DataFrame,
    updates: DataFrame | PendingBatch,
    cluster_by: Sequence[str] = (),
) -> None:
    """Atomically replace all rows matching `keys` with `updates`. Missing columns are null.

    Only key columns are scanned to find the files to rewrite. A clustered table has few of these,
    and `cluster_by` keeps the new files clustered. `keys` and `updates` should be materialized.
    An already staged batch is published as is, alongside the rewritten files.
    """
    target_df = table.read()
    matched_df = target_df.select(*keys.columns, "_metadata.file_path").join(
        keys, keys.columns, "semi"
    )
    affected_paths = {
        Folder(table.spark, unquote(path)).qualified().path
        for (path,) in matched_df.select("file_path").distinct().collect()
    }
    retained_paths = list(_iter_remaining_paths(table, affected_paths))
    if not all(table.can_list(path) for path in retained_paths[:1]):
        affected_paths, retained_paths = table.folders(), []

    merged_df = table.read(sorted(affected_paths)).join(keys, keys.columns, "anti")
    if isinstance(updates, PendingBatch):
        retained_paths.append(updates.folder.path)
    else:
        merged_df = merged_df.unionByName(updates, allowMissingColumns=True)
    merged_df = merged_df.select(target_df.columns)
    if cluster_by:
        # Salt with the partition ID so that even a heavily duplicated key can span adjacent files.
        merged_df = (
            merged_df.withColumn("_task", F.spark_partition_id())
            .repartitionByRange(*cluster_by, "_task")
            .sortWithinPartitions(*cluster_by)
            .drop("_task")
        )
    table.replace_paths(
        [*retained_paths, table.stage(merged_df).folder.path], target_df.schema
    )


def _iter_remaining_paths(table: Table, excluded_files: set[str]) -> Iterator[str]:
    """Yield the table's paths minus `excluded_files`, as whole folders where possible."""
    parents = {path.rpartition("/")[0] for path in excluded_files}
    for path in table.folders():
        if path in parents:
            children = Folder(table.spark, path).children()
            yield from (
                child.path for child in children if child.path not in excluded_files
            )
        elif path not in excluded_files:
            yield path
