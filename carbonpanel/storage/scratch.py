"""Materialize intermediate results in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from carbonpanel.storage.files import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_active_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


class ScratchScope:
    """Context manager that deletes its scratch folders on exit, except those written by `keep`."""

    def __enter__(self) -> ScratchScope:
        self.folders: list[Folder] = []
        self._outer = _active_scope.get()
        _active_scope.set(self)
        return self

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` in the outer scope so that it remains available after this one exits."""
        _active_scope.set(self._outer)
        try:
            return materialize(df)
        finally:
            _active_scope.set(self)

    def __exit__(self, *exc_info: object) -> None:
        _active_scope.set(self._outer)
        for folder in self.folders:
            folder.release()


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create a temporary folder that all executors can access.

    It is deleted when the enclosing `ScratchScope` exits, or at application exit if there is none.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="carbonpanel-"))
        checkpoint_dir = sc.getCheckpointDir()
    folder = Folder(spark, checkpoint_dir).temporary_child(f"carbonpanel_{prefix}")
    if scope := _active_scope.get():
        scope.folders.append(folder)
    return folder


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute and store a DataFrame so that it can be reused without recomputation.

    Rows are written as Parquet to shared storage, so they survive executor loss and later reads
    benefit from column pruning. They are read back in `spark` if given, which lets a streaming
    micro-batch use adaptive query execution even though its own session disables it.
    """
    return store_in(scratch_folder(spark or df.sparkSession, "rows"), df)


def store_in(folder: Folder, df: DataFrame) -> DataFrame:
    """Write a DataFrame to a new scratch folder and read it back in the folder's session."""
    with _enable_shuffle_cleanup(df.sparkSession):
        df.write.mode("append").parquet(folder.path)
    return folder.spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a query ends, rather than at a later garbage collection.

    A job with many materialized steps then needs only enough executor disk for its largest step.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
