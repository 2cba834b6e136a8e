"""Many-to-one lookup joins, with salting for skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 500
MAX_SALTS = 2_000
MAX_SALTED_KEYS = 1_000


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `dfs`."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on `keys` with null-safe equality. Lookup columns replace same-named columns in `df`."""
    key_aliases = {key: unique_column_name(key, df, lookup) for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return (
        df.drop(*(name for name in lookup.columns if name not in keys))
        .join(lookup.withColumnsRenamed(key_aliases), join_condition, how)
        .drop(*key_aliases.values())
    )


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "left",
) -> DataFrame:
    """Like `join_lookup`, but salt hot keys to distribute their rows across tasks.

    The lookup is read twice, so it should be materialized. Its `count_col` holds the number of
    rows per key in `df`; it only affects the plan and is dropped from the result. AQE alone would
    miss these keys, since it detects skew by size in bytes and duplicates compress very well.
    """
    salt_col = unique_column_name("salt", df, lookup)
    num_salts_col = unique_column_name("salts", df, lookup)
    num_salts = _salt_count(lookup, keys, count_col)
    bigint_cols = [
        f"`{name.replace('`', '``')}`" for name, dtype in df.dtypes if dtype == "bigint"
    ]
    row_hash = F.xxhash64(F.spark_partition_id(), *bigint_cols)
    replicated_lookup = (
        lookup.withColumn(num_salts_col, num_salts)
        .withColumn(salt_col, F.explode(F.sequence(F.lit(0), F.col(num_salts_col) - 1)))
        .drop(num_salts_col, count_col)
    )
    salted = df.withColumn(salt_col, F.pmod(row_hash, num_salts).cast("int"))
    return join_lookup(salted, replicated_lookup, [*keys, salt_col], how).drop(salt_col)


def _salt_count(lookup: DataFrame, keys: Sequence[str], count_col: str) -> Column:
    """Return the number of salts for each row's key, collecting at most `MAX_SALTED_KEYS` counts."""
    key_hash = F.xxhash64(*keys)
    hot_keys = lookup.filter(F.col(count_col) > ROWS_PER_SALT).orderBy(
        F.desc(count_col)
    )
    key_counts = hot_keys.select(key_hash, count_col).take(MAX_SALTED_KEYS) or [(0, 1)]
    salt_counts = {
        hashed: min(MAX_SALTS, math.ceil(count / ROWS_PER_SALT))
        for hashed, count in key_counts
    }
    salt_map = F.expr(
        f"map({', '.join(f'{hashed}L, {count}' for hashed, count in salt_counts.items())})"
    )
    return F.when(key_hash.isin(list(salt_counts)), salt_map[key_hash]).otherwise(1)
