"""Skew-resistant lag, lead and running totals that support groups too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carbonpanel.operators.slicing import GROUP, SLICE, Slicing


def with_neighbours(
    df: DataFrame,
    slicing: Slicing,
    value_columns: Sequence[str],
    sum_expr: str = "1L",
    in_ranges: bool = False,
) -> DataFrame:
    """Add lag, lead and running total columns per group, sorted by `slicing.order`, nulls first.

    `previous` and `next` are structs of the adjacent rows' `value_columns`, and are null at group
    boundaries. `running_total` sums `sum_expr` up to and including the current row. Spark prunes
    any of the three that are unused. Rows with equal sort keys are processed in the same task.
    With `in_ranges`, the output is range-partitioned by key, which costs an extra sampling pass.
    """
    row_struct = f"struct({', '.join(value_columns)})"
    partition_keys = [*slicing.keys, SLICE] if slicing.cuts else slicing.keys
    window = (
        f"PARTITION BY {', '.join(partition_keys)} ORDER BY {', '.join(slicing.order)}"
    )

    sliced_df = slicing.assign(df) if slicing.cuts else df
    if in_ranges:
        sliced_df = sliced_df.repartitionByRange(slicing.partitions, *partition_keys)
    elif slicing.cuts:
        sliced_df = sliced_df.repartition(slicing.partitions, *partition_keys)
    windowed_df = sliced_df.selectExpr(
        "*",
        f"lag({row_struct}) OVER ({window}) AS previous",
        f"lead({row_struct}) OVER ({window}) AS next",
        f"sum({sum_expr}) OVER ({window} ROWS UNBOUNDED PRECEDING) AS running_total",
    )
    if not slicing.cuts:
        return windowed_df
    return slicing.attach(
        windowed_df, _compute_slice_boundaries(df, slicing, row_struct, sum_expr)
    ).selectExpr(
        *df.columns,
        "coalesce(previous, _before) AS previous",
        "coalesce(next, _after) AS next",
        "coalesce(_earlier, 0) + running_total AS running_total",
    )


def _compute_slice_boundaries(
    df: DataFrame, slicing: Slicing, row_struct: str, sum_expr: str
) -> DataFrame:
    """Return the rows just `_before` and `_after` each slice, and the sum of `_earlier` slices."""
    sort_key = f"struct({', '.join(slicing.order)})"
    window = f"PARTITION BY {GROUP} ORDER BY {SLICE}"
    return slicing.summarize(
        df,
        f"min_by({row_struct}, {sort_key}) AS first_row",
        f"max_by({row_struct}, {sort_key}) AS last_row",
        f"sum({sum_expr}) AS total",
    ).selectExpr(
        SLICE,
        GROUP,
        f"lag(last_row) OVER ({window}) AS _before",
        f"lead(first_row) OVER ({window}) AS _after",
        f"sum(total) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _earlier",
    )
