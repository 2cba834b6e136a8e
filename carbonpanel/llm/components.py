"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonpanel.operators.lookups import join_salted
from carbonpanel.operators.slicing import partition_count
from carbonpanel.storage.scratch import ScratchScope, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in `edges` (node, other) to its `root`, the smallest node in its component.

    Root nodes have no output row. Large-star and small-star steps alternate until every component
    is a star (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge
    count never grows, long chains converge in roughly a logarithmic number of iterations, and a
    node's neighbours are never collected into a single task.
    """
    node = F.col("node")
    other = F.col("other")
    min_neighbour = F.col("least")
    with ScratchScope() as scope:
        directed_edges = materialize(
            edges.filter(node != other)
            .select(
                F.greatest(node, other).alias("node"),
                F.least(node, other).alias("other"),
            )
            .distinct()
        )
        # Session partitioning is sized for the corpus. Edges are far fewer and materialized often.
        num_partitions = partition_count(edges.sparkSession, 2 * directed_edges.count())
        while True:
            reversed_edges = directed_edges.select(
                other.alias("node"), node.alias("other")
            )
            neighbour_stats = _find_min_neighbours(
                directed_edges.union(reversed_edges), num_partitions
            )
            if neighbour_stats.filter(
                (min_neighbour < node) & (F.col("links") > 1)
            ).isEmpty():
                return scope.keep(directed_edges.withColumnRenamed("other", "root"))
            with ScratchScope() as iteration_scope:
                # Large-star: connect each node's larger neighbours to its neighbourhood's minimum.
                large_star_edges = materialize(
                    join_salted(reversed_edges, neighbour_stats, ["node"], "links")
                    .select(
                        other.alias("node"), F.least(node, min_neighbour).alias("other")
                    )
                    .distinct()
                    .coalesce(num_partitions)
                )
                # Small-star: connect each node and its smaller neighbours to the smallest of them.
                source_node = F.when(other == min_neighbour, node).otherwise(other)
                directed_edges = iteration_scope.keep(
                    join_salted(
                        large_star_edges,
                        _find_min_neighbours(large_star_edges, num_partitions),
                        ["node"],
                        "links",
                    )
                    .select(source_node.alias("node"), min_neighbour.alias("other"))
                    .distinct()
                    .coalesce(num_partitions)
                )


def _find_min_neighbours(edges: DataFrame, num_partitions: int) -> DataFrame:
    neighbour_stats = edges.groupBy("node").agg(
        F.min("other").alias("least"), F.count("*").alias("links")
    )
    return materialize(neighbour_stats.coalesce(num_partitions))
