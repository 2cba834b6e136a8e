"""Binary search over a sorted array, using expressions that support Spark code generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_count_below(
    df: DataFrame, output_col: str, sorted_array: Column, max_length: int, value: Column
) -> DataFrame:
    """Add `output_col` with the number of elements in `sorted_array` that are less than `value`.

    The array must be in ascending order and have at most `max_length` elements. Each binary search
    step is a separate projection. A higher-order function would be shorter, but Spark interprets
    lambdas, which makes them many times slower.
    """
    count = F.col(output_col)
    df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(max_length.bit_length())):
        step = 2**bit
        is_below = F.get(sorted_array, count + (step - 1)) < value
        df = df.withColumn(output_col, count + F.when(is_below, step).otherwise(0))
    return df
