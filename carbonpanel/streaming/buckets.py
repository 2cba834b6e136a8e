"""A table hash-bucketed by key, so that a batch reads and rewrites only the affected buckets."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from carbonpanel.operators.bounded import collect_small
from carbonpanel.storage.files import Folder
from carbonpanel.storage.relations import CommitMarker
from carbonpanel.storage.warehouse import LIVE, Warehouse
from carbonpanel.streaming.runtime import state_partitions

MAX_FOLDERS_PER_BUCKET = 12


class BucketedTable:
    """A live table whose bucket count is fixed to its stream's initial state partition count."""

    def __init__(self, warehouse: Warehouse, name: str, keys: Sequence[str]):
        self.table = warehouse.table(LIVE, name)
        metadata_folder = warehouse.root / "buckets" / warehouse.target
        if f"{name}.json" not in metadata_folder.names():
            metadata_folder.write_json(
                f"{name}.json", state_partitions(warehouse.spark)
            )
        self.count = metadata_folder.read_json(f"{name}.json")
        self.bucket = f"int(pmod(xxhash64({', '.join(keys)}), {self.count}))"

    def touched_by(self, batch_df: DataFrame) -> set[int]:
        bucket_rows = collect_small(
            batch_df.selectExpr(self.bucket).distinct(), self.count
        )
        return {bucket_id for (bucket_id,) in bucket_rows}

    def read(self, buckets: Collection[int]) -> DataFrame:
        return self.table.read(
            [path for path in self.table.folders() if _parse_bucket_id(path) in buckets]
        )

    def replace(
        self,
        rows: DataFrame,
        buckets: Collection[int] | None = None,
        mark: CommitMarker | None = None,
    ) -> None:
        """Overwrite the given buckets with `rows`, or the whole table if `buckets` is None."""
        folders = [] if buckets is None else self.table.folders()
        self._publish(
            [path for path in folders if _parse_bucket_id(path) not in buckets],
            rows,
            mark,
        )

    def append(self, rows: DataFrame, mark: CommitMarker) -> None:
        """Append rows idempotently, then compact any bucket that has too many folders.

        A bucket's largest folder is compacted only once the others combined reach its size.
        """
        if self.table.has_mark(mark):
            return self.table.register()
        self._publish(self.table.folders(), rows, mark)

        paths_by_bucket, paths_to_compact = defaultdict(list), []
        for path in self.table.folders():
            paths_by_bucket[_parse_bucket_id(path)].append(path)
        for paths in (
            paths
            for paths in paths_by_bucket.values()
            if len(paths) > MAX_FOLDERS_PER_BUCKET
        ):
            sizes = {
                path: Folder(self.table.spark, path).size_bytes() for path in paths
            }
            paths_to_compact += [
                path for path in paths if 2 * sizes[path] <= sum(sizes.values())
            ]
        if paths_to_compact:
            retained_paths = [
                path for path in self.table.folders() if path not in paths_to_compact
            ]
            self._publish(retained_paths, self.table.read(paths_to_compact), None)

    def _publish(
        self, kept: Sequence[str], rows: DataFrame, mark: CommitMarker | None
    ) -> None:
        rebalanced_df = rows.selectExpr("*", f"{self.bucket} AS _bucket").hint(
            "rebalance", "_bucket"
        )
        batch = self.table.stage(rebalanced_df.drop("_bucket"), self.bucket)
        self.table.replace_paths([*kept, *batch.part_paths()], batch.schema, mark)


def _parse_bucket_id(path: str) -> int | None:
    """Return a folder's bucket ID, or None for the placeholder folder of an empty table."""
    digits = path.rpartition("=")[2]
    return int(digits) if digits.isdigit() else None
