"""Expand rows with a count column back into duplicates, distributing the work across tasks.

Joining counts instead of duplicate rows avoids shuffling a hot key. AQE would not split its
partition, because it detects skew by compressed size and duplicates compress very well.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from carbonpanel.operators import slicing
from carbonpanel.operators.bounded import broadcast_if_small
from carbonpanel.storage.scratch import materialize

# Keys with more rows than this on one side of a many-to-many join are salted across tasks.
MAX_PAIRED_ROWS = 100


def join_counted(
    counted_df: DataFrame, other_df: DataFrame, keys: list[str], count_col: str
) -> DataFrame:
    """Inner join `counted_df` to `other_df`, keeping duplicates represented as counts in `count_col`.

    A key with n rows on both sides produces n * n pairs. For keys that are hot in `other_df`,
    duplicates on both sides are therefore aggregated, and the distinct rows use a salted join.
    """
    key_counts = other_df.groupBy(keys).agg(F.expr("count(1) AS _rows"))
    hot_keys = key_counts.filter(f"_rows > {MAX_PAIRED_ROWS}")
    if hot_keys.isEmpty():
        return counted_df.join(other_df, keys)

    salt_counts = broadcast_if_small(
        hot_keys.selectExpr(*keys, "int(ceil(sqrt(_rows))) AS _salts")
    )
    (estimated_pairs,) = salt_counts.selectExpr("sum(pow(_salts, 4))").first()
    num_partitions = min(
        slicing.partition_count(other_df.sparkSession, int(estimated_pairs)),
        slicing.MAX_CUTS,
    )
    replicated = (
        counted_df.join(salt_counts, keys)
        .groupBy(*counted_df.drop(count_col).columns, "_salts")
        .agg(F.sum(count_col).alias(count_col))
        .withColumn("_salt", F.expr("explode(sequence(0, _salts - 1))"))
    )
    salted = (
        other_df.join(salt_counts, keys)
        .groupBy(
            *other_df.columns,
            F.pmod(F.hash(*other_df.columns), "_salts").alias("_salt"),
        )
        .agg(F.expr("count(1) AS _equal_rows"))
    )
    salted_keys = [*keys, "_salt"]
    left, right = (
        side.repartition(num_partitions, *salted_keys) for side in (replicated, salted)
    )
    salted_join = left.join(right, salted_keys)
    unsalted_join = counted_df.join(salt_counts, keys, "anti").join(
        other_df.join(salt_counts, keys, "anti"), keys
    )
    return unsalted_join.union(
        salted_join.withColumn(
            count_col, F.col(count_col) * F.col("_equal_rows")
        ).select(unsalted_join.columns)
    )


def repeat_rows(df: DataFrame, count_col: str, cluster_by: Sequence[str]) -> DataFrame:
    """Repeat each row `count_col` times and drop that column. Counts must be positive.

    The output is range-partitioned and sorted by `cluster_by`, with ranges overlapping only at their
    boundaries. Ranges are balanced by output rows rather than input rows, so a hot key spans
    several adjacent partitions.
    """
    observation = Observation()
    counted_df = materialize(df.observe(observation, F.sum(count_col).alias("total")))
    total_rows = observation.get.get("total") or 1
    num_partitions = min(
        slicing.partition_count(df.sparkSession, total_rows), slicing.MAX_CUTS
    )
    chunk_size = math.ceil(total_rows / num_partitions / slicing.SAMPLES_PER_CUT)
    chunks = counted_df.selectExpr(
        "*",
        "xxhash64(_metadata.file_name, _metadata.row_index) AS _row",
        f"explode(sequence(0, {count_col} - 1, {chunk_size})) AS _made",
    ).selectExpr(
        *counted_df.drop(count_col).columns,
        f"least({chunk_size}, {count_col} - _made) AS _size",
        "xxhash64(_row, _made) AS _chunk",
    )

    # Sample chunks in proportion to their size, so each sample represents the same number of rows.
    sample = chunks.filter(f"pmod(_chunk, {chunk_size}) < _size")
    ranges = slicing.plan_ranges(sample, [*cluster_by, "_chunk"])
    if ranges.cuts:
        partition_id = F.expr(f"int({slicing.SLICE} div 2)")
        chunks = ranges.assign(chunks).repartitionById(ranges.partitions, partition_id)
    else:
        chunks = chunks.repartitionByRange(*cluster_by)
    return (
        chunks.sortWithinPartitions(*cluster_by)
        .selectExpr("*", "explode(sequence(1, _size)) AS _copy")
        .select(counted_df.drop(count_col).columns)
    )


def repeat_rows_sql(
    query: str, count_col: str, columns: str, keys: Sequence[str], num_partitions: int
) -> str:
    """Return SQL that selects `columns` from `query` and repeats each row `count_col` times.

    The expansion is distributed across `num_partitions` partitions.
    """
    # The square root keeps both the size and the number of chunks small, for any count.
    chunk_size = f"greatest(1000, ceil(sqrt({count_col})))"
    return f"""
        SELECT {columns}
        FROM (
            SELECT /*+ REPARTITION({num_partitions}, {", ".join(keys)}, _made) */ *
            FROM ({query}) LATERAL VIEW explode(sequence(0, {count_col} - 1, {chunk_size})) AS _made
        ) LATERAL VIEW explode(sequence(1, least({chunk_size}, {count_col} - _made))) AS _copy
    """
