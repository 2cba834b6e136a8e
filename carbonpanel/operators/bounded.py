"""Size-checked helpers for collecting, broadcasting and repartitioning."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carbonpanel.storage.scratch import materialize, scratch_folder, store_in

MAX_COLLECTED_ROWS = 10_000
MAX_BROADCAST_ROWS = 50_000
MAX_BROADCAST_BYTES = 16 * 2**20


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that reads start no Python tasks."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_small(df: DataFrame, max_rows: int = MAX_COLLECTED_ROWS) -> list[Row]:
    """Collect a small result, such as one row per year, and raise if it exceeds `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows of {', '.join(df.columns)}")
    return rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a join input and add a broadcast hint if it is within the row and byte limits.

    Larger inputs use a shuffle join. Either way the input is computed once, all downstream readers
    see the same rows, and the other side is not shuffled just because this side's size was unknown.
    """
    folder = scratch_folder(df.sparkSession, "side")
    materialized = store_in(folder, df)
    is_small = (
        folder.size_bytes() <= MAX_BROADCAST_BYTES and materialized.count() <= max_rows
    )
    return F.broadcast(materialized) if is_small else materialized


def broadcast_summary(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Like `broadcast_if_small`, for inputs that do not grow with the data, e.g. one row per year.

    Skips the round trip through storage, but computes the input twice if it exceeds `max_rows`.
    """
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return materialize(df)
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))


def repartition_scan(scan: DataFrame, unique_id_col: str) -> DataFrame:
    """Repartition a scan across all cores before expensive parsing, unless it already uses them.

    A few files cannot use every core however they are split, since each Parquet row group is read
    by a single task. Streaming micro-batches are assumed to contain only a few files.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    has_enough_parallelism = not scan.isStreaming and (
        scan.rdd.getNumPartitions() > 2 * num_cores
        or len(scan.inputFiles()) >= num_cores
    )
    return (
        scan if has_enough_parallelism else scan.repartition(num_cores, unique_id_col)
    )
