"""Helpers for reading landed tables as streams and writing streams to a warehouse.

Offsets and state are checkpointed in the warehouse, so a restarted stream resumes where it
stopped. A stream triggers every `interval`; without one, it processes all available data and stops.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from carbonpanel.sources.tables import SCHEMAS
from carbonpanel.storage.relations import CommitMarker
from carbonpanel.storage.scratch import ScratchScope
from carbonpanel.storage.warehouse import LIVE, Warehouse

# A backlog is processed in micro-batches of about this size, with a checkpoint after each.
MAX_BATCH_BYTES = 32 * 2**30

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

# Use RocksDB because state outgrows the heap. Tracking row counts would cost a read per write.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    # The file source requires a directory or a glob, so use a glob to support single files.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def append_stream(
    warehouse: Warehouse, name: str, stream_df: DataFrame, interval: str | None
) -> StreamingQuery:
    """Append every row to the live table `name` exactly once, using Spark's file sink."""
    output_dir = (warehouse.root / "appended" / warehouse.target / name).create()
    table = warehouse.table(LIVE, name)
    if not table.exists():
        table.adopt(output_dir.path, stream_df.schema.toNullable())
    writer = stream_df.writeStream.format("parquet").option("path", output_dir.path)
    return _start_query(warehouse, name, writer, interval)


def update_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, CommitMarker], None],
    interval: str | None,
) -> StreamingQuery:
    """Call `batch_handler` with each micro-batch's new or updated rows and a commit marker.

    On restart, Spark replays the in-flight batch. Tables that already have its marker skip the
    write, so each row is applied exactly once. Scratch data is cleaned up after each batch.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchScope():
            batch_handler(batch_df, CommitMarker(name, str(batch_id)))

    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    partition_conf = {_SHUFFLE_PARTITIONS_CONF: str(state_partitions(warehouse.spark))}
    with _temporary_conf_defaults(warehouse.spark, _STATE_DEFAULTS | partition_conf):
        return _start_query(warehouse, name, writer, interval)


def state_partitions(spark: SparkSession) -> int:
    """Return the state partition count, which is fixed permanently when a stream first starts.

    In local mode it defaults to the core count, since each partition commits a state store in
    every batch. A cluster may start with only a few executors, so Spark's own default is used
    as a lower bound there.
    """
    if configured := spark.conf.get(_SHUFFLE_PARTITIONS_CONF, None):
        return int(configured)
    num_cores = spark.sparkContext.defaultParallelism
    if spark.sparkContext.master.startswith("local"):
        return num_cores
    return max(num_cores, int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF)))


def _start_query(
    warehouse: Warehouse, name: str, writer: DataStreamWriter, interval: str | None
) -> StreamingQuery:
    checkpoint_dir = warehouse.root / "streams" / warehouse.target / name
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir.path)
        .trigger(**trigger)
        .start()
    )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys that are not explicitly set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
