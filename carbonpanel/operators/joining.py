"""Keep joins eligible for skew join optimization in adaptive query execution (AQE).

Spark splits a skewed join partition only if both sides come directly from a shuffle. An aggregate
on the join key does not, since it is already partitioned by that key. Coalescing it to more
partitions than it has moves no data, but discards its output partitioning and forces a new shuffle.
Forcing skew join optimization does not help here: that setting only allows a shuffle after the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

_PARTITION_COUNT_UPPER_BOUND = 2**24


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Discard an aggregate's output partitioning so that AQE can split a skewed join on its key."""
    return aggregated.coalesce(_PARTITION_COUNT_UPPER_BOUND)
