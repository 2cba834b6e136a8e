"""Split hot groups into slices so that window functions never sort a huge group in one task.

A window partitioned by year sorts each year in a single task, and one partitioned by country does
the same for a country that was reloaded a million times. This module samples the data to detect
oversized groups and choose cut points along their sort order, as in a sample sort. An operator then
evaluates its window within each slice and combines the result with the group's other slices.

Cut points only affect load balancing: the result is the same with any cut points, or none.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonpanel.operators.searching import with_count_below

# Config key for the row count above which a group is hot. If unset, see `_hot_group_threshold`.
HOT_GROUP_ROWS = "spark.carbonpanel.hotGroupRows"

_DOMINANT_SHARE = 0.2
_MIN_DOMINANT_ROWS = 10_000
_MIN_STRAGGLER_ROWS = 200_000
_MIN_GROUPS_PER_TASK = 4

MAX_CUTS = 2**15 - 1
_MIN_SLICES_PER_GROUP = 4
SAMPLES_PER_CUT = 16
_TASKS_PER_CORE = 4
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 20_000, 2_000_000

SLICE = "_slice"
GROUP = "_group"
ON_CUT = f"({SLICE} % 2 = 1)"


@dataclass(frozen=True)
class CutPoints:
    """An ascending array of `points`, a row's comparable `position`, and each point's key hash."""

    points: Column
    position: Column
    hashes: Sequence[int]


@dataclass(frozen=True)
class Slicing:
    """A plan for splitting the groups of `keys` along the ascending SQL expressions in `order`.

    `partitions` is an explicit partition count sized for the whole input. Without it, adaptive
    execution would coalesce by compressed size and put a hot key's near-identical rows back into
    one task.
    """

    keys: Sequence[str]
    order: Sequence[str]
    partitions: int
    cuts: CutPoints | None = None

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the SLICE column, which is non-decreasing along each group's sort order.

        Rows between two cut points get an even number. Rows equal to a cut point get their own odd
        number, which isolates very frequent values from all others.
        """
        points = self.cuts.points
        position = F.col("_at")
        count_below = F.col("_past")
        positioned_df = df.withColumn("_at", self.cuts.position)
        indexed_df = with_count_below(
            positioned_df, "_past", points, len(self.cuts.hashes), position
        )
        is_on_cut = F.get(points, count_below).eqNullSafe(position)
        return indexed_df.select(
            *df.columns, (2 * count_below + is_on_cut.cast("int")).alias(SLICE)
        )

    def summarize(self, df: DataFrame, *aggregates: str) -> DataFrame:
        """Aggregate to one row per SLICE of each GROUP that has cut points.

        A group with n cuts has at most 2n + 1 slices, so there are at most 3 * MAX_CUTS rows.
        The input is repartitioned first because aggregating structs sorts a task's entire input,
        which may be a whole hot group, since near-identical rows compress well.
        """
        sliced_df = self.assign(self.of_cut_groups(df)).repartition(
            self.partitions, SLICE
        )
        return sliced_df.groupBy(SLICE, GROUP).agg(*map(F.expr, aggregates))

    def of_cut_groups(self, df: DataFrame, *others: Slicing) -> DataFrame:
        """Filter to the groups split by this slicing or `others`, and add the GROUP column."""
        hashes = {
            key_hash for slicing in (self, *others) for key_hash in slicing.cuts.hashes
        }
        hashes_sql = ", ".join(f"{key_hash}L" for key_hash in sorted(hashes))
        return df.filter(f"{_key_hash_sql(self.keys)} IN ({hashes_sql})").select(
            "*", self._group()
        )

    def attach(self, sliced_df: DataFrame, summary_df: DataFrame) -> DataFrame:
        """Left join a broadcast per-slice summary onto the sliced rows."""
        return sliced_df.select("*", self._group()).join(
            F.broadcast(summary_df), [SLICE, GROUP], "left"
        )

    def _group(self) -> Column:
        return F.expr(f"struct({', '.join(self.keys) or 0}) AS {GROUP}")


def plan_slicing(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
) -> Slicing:
    """Plan the slicing for a single sort order. See `plan_slicings`."""
    return plan_slicings(df, keys, [order], row_count)[0]


def plan_slicings(
    df: DataFrame,
    keys: Sequence[str],
    orders: Sequence[Sequence[str]],
    row_count: int | None = None,
) -> list[Slicing]:
    """Detect the hot groups of `keys` and choose their cut points for each sort order.

    `df` is sampled, and also counted unless `row_count` is given, so it should be cheap to read.
    It need not be the DataFrame that is sliced later: the stored table from which that DataFrame
    is derived also works.
    """
    if row_count is None:
        row_count = df.count()
    hot_threshold = _hot_group_threshold(df.sparkSession, row_count, len(orders))
    num_partitions = partition_count(df.sparkSession, row_count, len(orders))
    base_slicings = [Slicing(keys, order, num_partitions) for order in orders]
    if row_count <= hot_threshold:
        return base_slicings

    # The sample is capped at about SAMPLES_PER_CUT * MAX_CUTS rows, regardless of table size.
    rows_per_slice = max(hot_threshold / _MIN_SLICES_PER_GROUP, row_count / MAX_CUTS, 1)
    stride = min(SAMPLES_PER_CUT, int(rows_per_slice))
    fraction = stride / rows_per_slice
    positions = {
        f"at{n}": F.expr(_position_sql(keys, order)) for n, order in enumerate(orders)
    }
    hot_sample_df = (
        df.sample(fraction, seed=0)
        .select(*(position.alias(name) for name, position in positions.items()))
        .selectExpr("*", "count(1) OVER (PARTITION BY at0.hash) AS sampled")
        .filter(F.col("sampled") > hot_threshold * fraction)
    )
    points = hot_sample_df.select(
        *(_every_nth(name, stride) for name in positions)
    ).toArrow()
    return [
        replace(
            slicing,
            cuts=_build_cut_points(
                df.sparkSession, points.select([name]), positions[name]
            ),
        )
        for slicing, name in zip(base_slicings, positions, strict=True)
    ]


def plan_ranges(sample_df: DataFrame, order: Sequence[str]) -> Slicing:
    """Plan ranges with a cut point every `SAMPLES_PER_CUT` sampled rows, up to `MAX_CUTS`."""
    position = F.expr(_position_sql([], order))
    points_df = sample_df.select(position.alias("at")).select(
        _every_nth("at", SAMPLES_PER_CUT)
    )
    cuts = _build_cut_points(sample_df.sparkSession, points_df.toArrow(), position)
    return Slicing([], order, len(cuts.hashes) + 1 if cuts else 1, cuts)


def _hot_group_threshold(spark: SparkSession, row_count: int, num_orders: int) -> int:
    """Return the row count above which a group is hot.

    By default, a group is hot if it dominates the table, causes a straggler task, or is too large.
    It is a straggler if it costs more than slicing, which adds one pass per sort order. It is too
    large unless several groups of its size fit in a task, since groups are hash-partitioned.
    """
    dominance_limit = max(_DOMINANT_SHARE * row_count, _MIN_DOMINANT_ROWS)
    rows_per_core = row_count / spark.sparkContext.defaultParallelism
    straggler_limit = max((1 + num_orders) * rows_per_core, _MIN_STRAGGLER_ROWS)
    size_limit = _max_rows_per_task(num_orders) / _MIN_GROUPS_PER_TASK
    return int(
        spark.conf.get(HOT_GROUP_ROWS, None)
        or min(dominance_limit, straggler_limit, size_limit)
    )


def partition_count(spark: SparkSession, row_count: int, num_orders: int = 1) -> int:
    """Return a partition count for `row_count` rows that keeps all cores busy and tasks small."""
    target_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(
        min(target_tasks, row_count // _MIN_TASK_ROWS),
        row_count // _max_rows_per_task(num_orders),
        _MIN_SLICES_PER_GROUP,
    )


def _max_rows_per_task(num_orders: int) -> int:
    """Return the row limit for a task, which holds one sorted copy per sort order at once."""
    return _MAX_TASK_ROWS // num_orders


def _every_nth(column: str, stride: int) -> Column:
    sorted_values = F.sort_array(F.collect_list(column))
    evenly_spaced = F.filter(
        sorted_values, lambda _, index: index % stride == stride - 1
    )
    return F.slice(evenly_spaced, 1, MAX_CUTS).alias(column)


def _build_cut_points(
    spark: SparkSession, points: pa.Table, position: Column
) -> CutPoints | None:
    """Build `CutPoints` from the single array in `points`, or return None if it is empty.

    A scalar subquery keeps the array out of the query plan's text and expression tree.
    """
    hashes = points.column(0)[0].values.field("hash").to_pylist()
    if not hashes:
        return None
    points_df = spark.createDataFrame(points)
    return CutPoints(
        points_df.scalar(),
        position.cast(points_df.schema[0].dataType.elementType),
        hashes,
    )


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys) or 0})"


def _position_sql(keys: Sequence[str], order: Sequence[str]) -> str:
    sort_fields = ", ".join(f"{expr} AS value{n}" for n, expr in enumerate(order))
    return f"struct({_key_hash_sql(keys)} AS hash, {sort_fields})"
