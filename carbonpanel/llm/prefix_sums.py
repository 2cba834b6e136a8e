"""Distributed prefix sums over groups of any size, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonpanel.operators.bounded import broadcast_if_small
from carbonpanel.operators.lookups import join_lookup, unique_column_name
from carbonpanel.storage.scratch import ScratchScope, materialize


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `value` within each group.

    Rows are range-partitioned by group and sort key, so a large group spans many partitions. Each
    partition is summed independently, and only one total per partition and group is exchanged.
    Nulls form their own group and sort last. Tied rows have an arbitrary but fixed order and may
    also span partitions. Partitions are materialized so that task retries see the same data.
    """
    row_id_col, partition_col, offset_col = (
        unique_column_name(prefix, df) for prefix in ("row", "range", "offset")
    )
    sort_keys = [*(F.asc_nulls_last(column) for column in order_by), row_id_col]
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with ScratchScope() as scope:
        indexed_rows = materialize(
            df.withColumn(row_id_col, F.monotonically_increasing_id())
        )
        range_partitioned = indexed_rows.repartitionByRange(
            num_partitions, *group_by, *sort_keys
        )
        with_partition_ids = scope.keep(
            range_partitioned.withColumn(partition_col, F.spark_partition_id())
        )

    partition_totals = with_partition_ids.groupBy(partition_col, *group_by).agg(
        F.sum(value).alias(offset_col)
    )
    offsets = partition_totals.withColumn(
        offset_col, _sum_preceding(F.col(offset_col), group_by, [partition_col])
    )
    local_sums = with_partition_ids.repartitionById(
        num_partitions, partition_col
    ).withColumn(
        output_col, _sum_preceding(value, [partition_col, *group_by], sort_keys)
    )
    return (
        join_lookup(local_sums, broadcast_if_small(offsets), [partition_col, *group_by])
        .withColumn(output_col, F.col(output_col) + F.col(offset_col))
        .drop(row_id_col, partition_col, offset_col)
    )


def _sum_preceding(
    value: Column, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))
