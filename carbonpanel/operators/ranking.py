"""Exact ranks, top-N rows and medians, including for groups too large for a single task.

These operators read their input several times, so pass a stored table or a materialized DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonpanel.operators.bounded import broadcast_summary
from carbonpanel.operators.slicing import GROUP, ON_CUT, SLICE, Slicing, plan_slicings
from carbonpanel.storage.scratch import materialize

SKETCH_ACCURACY = 10_000

# Salt expressions for splitting large groups of tied rows. Duplicates compress so well that one
# task may read millions, distinguishable only by file position. Both are stable across task retries.
SALT_BY_PARTITION = "spark_partition_id()"
SALT_BY_FILE_POSITION = "hash(_metadata.file_name, _metadata.row_index DIV 10000)"


def with_ranks(
    df: DataFrame,
    keys: Sequence[str],
    rank_exprs: Mapping[str, str],
    is_scan: bool = False,
    rows: int | None = None,
) -> DataFrame:
    """Add a `rank() OVER (PARTITION BY keys ORDER BY expr DESC)` column per entry in `rank_exprs`.

    If no group is skewed, these are plain windows that share one shuffle. Set `is_scan` when `df`
    is a file scan to distribute tied rows across tasks even if a single task reads them all.
    Passing the row count as `rows` saves a pass over the data.
    """
    result, slicings = _prepare_ranking(df, keys, rank_exprs, rows)
    slice_weights = _compute_slice_weights(df, slicings, "1L")
    salt_sql = SALT_BY_PARTITION
    if slice_weights and is_scan:
        salt_sql = "_part"
        result = result.selectExpr("*", f"{SALT_BY_FILE_POSITION} AS _part")
    for name, slicing in slicings.items():
        rank_sql = f"CAST(rank() OVER ({_descending_window_sql(slicing)}) AS BIGINT)"
        if not slicing.cuts:
            result = result.selectExpr("*", f"{rank_sql} AS {name}")
            continue
        slice_ranks = _repartition_by_slice(result, slicing, salt_sql).selectExpr(
            "*", f"{rank_sql} AS _rank"
        )
        result = slicing.attach(slice_ranks, slice_weights[name]).selectExpr(
            *result.columns, f"coalesce(_in_higher_slices, 0) + _rank AS {name}"
        )
    return result.drop("_part")


def with_weighted_ranks(
    df: DataFrame,
    keys: Sequence[str],
    rank_exprs: Mapping[str, str],
    weight: str = "1L",
) -> DataFrame:
    """Add a column per entry in `rank_exprs` with the row's weighted rank within its group.

    A weighted rank is a struct of two sums of `weight`: `above`, over rows with a strictly greater
    value, and `tied`, over rows with an equal value, including this one. Nulls tie and rank last.
    """
    result, slicings = _prepare_ranking(df, keys, rank_exprs)
    slice_weights = _compute_slice_weights(df, slicings, weight)
    for name, slicing in slicings.items():
        tied_sql = (
            f"sum({weight}) OVER ({_descending_window_sql(slicing)} RANGE CURRENT ROW)"
        )
        cumulative_sql = f"sum({weight}) OVER ({_descending_window_sql(slicing)} RANGE UNBOUNDED PRECEDING)"
        rank_sql = f"struct({cumulative_sql} - {tied_sql} AS above, {tied_sql} AS tied)"
        if not slicing.cuts:
            result = result.selectExpr("*", f"{rank_sql} AS {name}")
            continue
        slice_ranks = _repartition_by_slice(result, slicing).selectExpr(
            "*", f"{rank_sql} AS _standing"
        )
        result = slicing.attach(slice_ranks, slice_weights[name]).selectExpr(
            *result.columns,
            f"""struct(
                    coalesce(_in_higher_slices, 0) + _standing.above AS above,
                    IF({ON_CUT}, _in_slice, _standing.tied) AS tied) AS {name}""",
        )
    return result


def filter_top_ranked(
    df: DataFrame, key: str, value_sql: str, top_n: int, rank_col: str
) -> DataFrame:
    """Return the `top_n` rows of each group by a non-null value, including ties.

    Each task keeps only its local top rows to find the top values. A join then selects the rows
    with those values, so even a very large tie is never shuffled into a single partition.
    """
    with_value = df.withColumn("_value", F.expr(value_sql))
    top_values = (
        with_value.selectExpr(
            key,
            "_value",
            f"row_number() OVER (PARTITION BY {key} ORDER BY _value DESC) AS place",
        )
        .filter(f"place <= {top_n}")
        .groupBy(key, "_value")
        .agg(F.expr(f"CAST(min(place) AS BIGINT) AS {rank_col}"))
    )
    return with_value.join(broadcast_summary(top_values), [key, "_value"]).drop(
        "_value"
    )


def compute_exact_medians(
    df: DataFrame, key: str, value_sql: str, output_col: str
) -> DataFrame:
    """Return the median of each group's non-null values, averaging the middle two for even counts.

    A quantile sketch with bounded error gives a narrow interval containing the median. Clamping all
    values to that interval preserves the median and leaves few distinct values to sort.
    """
    values = df.selectExpr(key, f"{value_sql} AS value").filter("value IS NOT NULL")
    margin = 3 / SKETCH_ACCURACY
    percentiles_sql = f"array({0.5 - margin}, {0.5 + margin})"
    intervals = values.groupBy(key).agg(
        F.expr(
            f"percentile_approx(value, {percentiles_sql}, {SKETCH_ACCURACY}) AS ends"
        )
    )
    return (
        values.join(broadcast_summary(intervals), key)
        .groupBy(key, F.expr("least(greatest(value, ends[0]), ends[1]) AS value"))
        .agg(F.expr("count(1) AS copies"))
        .selectExpr(
            "*",
            f"sum(copies) OVER (PARTITION BY {key} ORDER BY value) AS up_to_here",
            f"sum(copies) OVER (PARTITION BY {key}) AS total",
        )
        .filter("2 * up_to_here >= total AND 2 * (up_to_here - copies) <= total")
        .groupBy(key)
        .agg(F.expr(f"(min(value) + max(value)) / 2 AS {output_col}"))
    )


def _prepare_ranking(
    df: DataFrame,
    keys: Sequence[str],
    rank_exprs: Mapping[str, str],
    rows: int | None = None,
) -> tuple[DataFrame, dict[str, Slicing]]:
    """Return `df`, repartitioned by `keys` if no group is sliced, and each expression's slicing."""
    slicings = plan_slicings(df, keys, [[expr] for expr in rank_exprs.values()], rows)
    if keys and not slicings[0].cuts:
        df = df.repartition(slicings[0].partitions, *keys)
    return df, dict(zip(rank_exprs, slicings, strict=True))


def _repartition_by_slice(
    df: DataFrame, slicing: Slicing, salt_sql: str = SALT_BY_PARTITION
) -> DataFrame:
    """Repartition by slice, salting rows on a boundary as they all tie and need no co-location."""
    salt = F.expr(f"IF({ON_CUT}, {salt_sql}, 0)")
    salted = slicing.assign(df).withColumn("_salt", salt)
    return salted.repartition(slicing.partitions, *_partition_columns(slicing))


def _partition_columns(slicing: Slicing) -> Sequence[str]:
    return [*slicing.keys, SLICE, "_salt"] if slicing.cuts else slicing.keys


def _descending_window_sql(slicing: Slicing) -> str:
    (order_sql,) = slicing.order
    return f"PARTITION BY {', '.join(_partition_columns(slicing)) or 0} ORDER BY {order_sql} DESC"


def _compute_slice_weights(
    df: DataFrame, slicings: Mapping[str, Slicing], weight: str
) -> dict[str, DataFrame]:
    """Sum the weight in each slice and in all higher slices, for every ordering in a single pass."""
    first_slicing = next(iter(slicings.values()))
    if not first_slicing.cuts:
        return {}
    sliced = first_slicing.of_cut_groups(df, *slicings.values())
    for name, slicing in slicings.items():
        sliced = slicing.assign(sliced).withColumnRenamed(SLICE, f"{SLICE}_{name}")
    stack_args = ", ".join(f"'{name}', {SLICE}_{name}" for name in slicings)
    weights = materialize(
        sliced.selectExpr(
            "*", f"stack({len(slicings)}, {stack_args}) AS (_order, {SLICE})"
        )
        .groupBy("_order", SLICE, GROUP)
        .agg(F.expr(f"sum({weight}) AS _in_slice"))
        .selectExpr(
            "*",
            f"""sum(_in_slice) OVER (
                    PARTITION BY _order, {GROUP} ORDER BY {SLICE} DESC
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _in_higher_slices""",
        )
    )
    return {
        name: weights.filter(f"_order = '{name}'").drop("_order") for name in slicings
    }
