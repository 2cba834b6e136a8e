"""Pivot from long to wide format, with the same result as a chain of full outer joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonpanel.operators.bounded import broadcast_summary
from carbonpanel.operators.joining import prepare_for_skew_join
from carbonpanel.operators.repeating import repeat_rows

MAX_COLLECTED_ROWS_PER_KEY = 1_000


def pivot_wide(
    long_df: DataFrame,
    keys: Sequence[str],
    column_exprs: Mapping[str, str],
    max_collected_rows: int = MAX_COLLECTED_ROWS_PER_KEY,
) -> DataFrame:
    """Pivot to one row per non-null key and one column per entry in `column_exprs`.

    Each expression must be null on rows that belong to other columns. Missing values are null,
    and duplicates produce a cross product: two rows in each of two columns give four rows.

    Each key's rows are normally collected in a single shuffle. Values of the first key column
    with more than `max_collected_rows` rows fall back to joins; counting by that column is cheaper
    than by the full key. The input is read several times, so pass a stored table or a
    materialized DataFrame.
    """
    leading_key = keys[0]
    counts_df = long_df.groupBy(leading_key).count()
    hot_keys_df = broadcast_summary(
        counts_df.filter(f"count > {max_collected_rows}").drop("count")
    )
    if hot_keys_df.isEmpty():
        return _pivot_by_aggregation(long_df, keys, column_exprs)
    regular_df = _pivot_by_aggregation(
        long_df.join(hot_keys_df, leading_key, "left_anti"), keys, column_exprs
    )
    return regular_df.unionByName(
        _pivot_by_join(
            long_df.join(hot_keys_df, leading_key, "left_semi"),
            list(keys),
            column_exprs,
        )
    )


def _pivot_by_aggregation(
    long_df: DataFrame, keys: Sequence[str], column_exprs: Mapping[str, str]
) -> DataFrame:
    collect_exprs = (
        F.expr(f"collect_list({expr}) AS {name}") for name, expr in column_exprs.items()
    )
    wide_df = long_df.groupBy(*keys).agg(*collect_exprs)
    for name in column_exprs:
        wide_df = wide_df.withColumn(name, F.explode_outer(name))
    return wide_df


def _pivot_by_join(
    long_df: DataFrame, keys: list[str], column_exprs: Mapping[str, str]
) -> DataFrame:
    """Pivot by joining each column's distinct values and counts, then restore the duplicates.

    Missing values are padded with a null row, because Spark only splits hot keys in inner joins.
    """
    count_exprs = (
        F.expr(f"count({expr}) AS {name}") for name, expr in column_exprs.items()
    )
    counts_df = long_df.groupBy(keys).agg(*count_exprs)
    wide_df = prepare_for_skew_join(counts_df.selectExpr(*keys, "1L AS copies"))
    for name, expr in column_exprs.items():
        present_df = long_df.selectExpr(*keys, f"{expr} AS {name}").filter(
            f"{name} IS NOT NULL"
        )
        missing_df = counts_df.filter(f"{name} = 0").selectExpr(
            *keys, f"NULL AS {name}", "1L AS count"
        )
        wide_df = (
            wide_df.join(
                present_df.groupBy(*keys, name).count().unionByName(missing_df), keys
            )
            .withColumn("copies", F.expr("copies * count"))
            .drop("count")
            .hint("rebalance")
        )
    return repeat_rows(wide_df, "copies", keys)
