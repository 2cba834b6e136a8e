"""Deduplicate rows by key, using partial aggregation within each task before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keys_not_null_sql(keys: Sequence[str]) -> str:
    """Return a SQL predicate that is true when all key columns are non-null."""
    return "(" + " AND ".join(f"{key} IS NOT NULL" for key in keys) + ")"


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null if `allow_missing`."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing), dfs)


def max_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with the maximum non-null value of each non-key column."""
    max_exprs = (
        f"max({column}) AS {column}" for column in df.columns if column not in keys
    )
    return df.groupBy(*keys).agg(*map(F.expr, max_exprs))


def latest_max_per_key(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    extra_aggs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Like `max_per_key`, but use only the rows at each key's latest `time_col`.

    Nulls are not filled from older rows. `extra_aggs` maps column names to SQL aggregates over all
    of the key's rows; each adds or replaces a column.
    """
    # The structs compare by time first; for equal times, any non-null value is greater than null.
    aggregates = {
        column: (
            f"max({time_col})"
            if column == time_col
            else f"max(struct({time_col}, {column})).{column}"
        )
        for column in df.columns
        if column not in keys
    } | dict(extra_aggs or {})
    agg_exprs = (F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    return df.groupBy(*keys).agg(*agg_exprs)


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Return each key's last row by `order_by`, plus `extra_aggs` computed over all of its rows.

    Uses an aggregate rather than a window function, so it also works on streaming DataFrames.
    """
    other_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    last_row_sql = f"max(struct({', '.join([*order_by, *other_cols])})) AS _last"
    grouped = df.groupBy(*keys).agg(*map(F.expr, [last_row_sql, *extra_aggs]))
    return grouped.select("*", "_last.*").drop("_last")
