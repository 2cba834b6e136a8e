"""Sequence packing for document pieces, using an island-model genetic algorithm.

Pieces are ranked by length and distributed round-robin across bounded-size shards, so each shard
reflects the corpus's length distribution. Several islands evolve packings of each shard (see
`genetic`), and each island is a row that any task can process. Between epochs, a shuffle migrates
each island's best packing to the next island in a ring. Finally, underfilled sequences from all
shards are combined and repacked in a second pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carbonpanel.llm.columns import unwrap_row
from carbonpanel.llm.genetic import Island
from carbonpanel.llm.prefix_sums import with_prefix_sum
from carbonpanel.llm.tasks import make_row_udf
from carbonpanel.llm.tokens import END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, tokenize_pieces
from carbonpanel.storage.scratch import ScratchScope, materialize

WELL_FILLED_RATIO = 0.99
_ISLAND_STATE_SCHEMA = "struct<cost: array<long>, members: array<binary>>"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic search settings. Each epoch runs `generations` generations, then a migration."""

    shard_pieces: int = 4_096
    islands: int = 3
    population: int = 6
    epochs: int = 3
    generations: int = 6
    seed: int = 0


DEFAULT_EVOLUTION_CONFIG = EvolutionConfig()


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_token_id: int = END_OF_DOCUMENT_ID,
    with_ids: bool = True,
    config: EvolutionConfig = DEFAULT_EVOLUTION_CONFIG,
) -> DataFrame:
    """Tokenize documents with `tokenize_pieces` and pack the result with `pack_pieces`."""
    pieces = tokenize_pieces(
        documents, tokenizer_file, capacity, end_token_id, with_ids
    )
    return pack_pieces(pieces, capacity, config)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    config: EvolutionConfig = DEFAULT_EVOLUTION_CONFIG,
) -> DataFrame:
    """Assign each piece (doc_id, piece, length) a `sequence_id` and a gapless, zero-based `offset`.

    Lengths must be between 1 and `capacity`. Every row is packed exactly once, so duplicates are
    preserved. Ties in length are broken by a hash of the piece's IDs, which may be null, so
    reruns produce the same sequences.
    """
    indexed_pieces = materialize(
        pieces.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_id")
        )
    )
    tiebreaker = F.xxhash64(F.lit(config.seed), "row.doc_id", "row.piece").alias("draw")
    with ScratchScope() as scope:
        piece_lengths = indexed_pieces.select("row_id", "row.length", tiebreaker)
        if not piece_lengths.filter(
            ~F.col("length").between(1, capacity) | F.isnull("length")
        ).isEmpty():
            raise ValueError(f"every piece needs a length from 1 to {capacity}")
        items = materialize(
            with_prefix_sum(piece_lengths, "item", F.lit(1), ["length", "draw"]).drop(
                "draw"
            )
        )
        is_full = F.col("length") == capacity
        full_sequences = items.filter(is_full).selectExpr(
            "row_id", "item AS sequence_id", "0L AS offset"
        )
        packed_items = _pack_two_pass(items.filter(~is_full), capacity, config)
        assignments = scope.keep(
            full_sequences.unionByName(packed_items.select(*full_sequences.columns))
        )
    extra_columns = {name: F.col(name) for name in ("sequence_id", "offset")}
    return unwrap_row(indexed_pieces.join(assignments, "row_id"), extra_columns)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids` and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _pack_two_pass(
    items: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Pack each shard, then repack underfilled sequences together if that reduces their count."""
    num_items = items.count()
    first_pass = _pack_items(
        items.withColumn("rank", F.col("item")), num_items, capacity, config
    )
    if num_items <= config.shard_pieces:
        return first_pass
    is_underfilled = F.col("fill") < WELL_FILLED_RATIO * capacity
    underfilled = first_pass.filter(is_underfilled)
    ranked_items = with_prefix_sum(
        underfilled.select(*items.columns), "rank", F.lit(1), ["item"]
    )
    second_pass = _pack_items(ranked_items, underfilled.count(), capacity, config)
    if (
        second_pass.filter("offset = 0").count()
        >= underfilled.filter("offset = 0").count()
    ):
        return first_pass
    return first_pass.filter(~is_underfilled).unionByName(second_pass)


def _pack_items(
    items: DataFrame, num_items: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Pack items ranked by length into sequences, each identified by the ID of its last item."""
    shard = F.col("rank") % max(1, math.ceil(num_items / config.shard_pieces))
    sorted_items = F.sort_array(
        F.collect_list(F.struct("item", "length", "row_id")), asc=False
    )
    shards = materialize(
        items.groupBy(shard.alias("shard")).agg(sorted_items.alias("items"))
    )
    best_packings = _find_best_packings(
        shards.selectExpr("shard", "items.length AS sizes"), capacity, config
    )

    sequence_window = Window.partitionBy("shard", "bins")
    ordered_window = sequence_window.orderBy(F.desc("item"))
    return materialize(
        shards.join(best_packings, "shard")
        .select("shard", F.inline(F.arrays_zip("items", "bins")))
        .select("shard", "bins", "items.*")
        .select(
            "item",
            "length",
            "row_id",
            F.min("item").over(sequence_window).alias("sequence_id"),
            (F.sum("length").over(ordered_window) - F.col("length")).alias("offset"),
            F.sum("length").over(sequence_window).alias("fill"),
        )
    )


def _find_best_packings(
    shards: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Given each shard's item `sizes`, return the `bins` of its best packing across all islands."""
    # Rows are few but expensive to process, so AQE must not coalesce their partitions.
    num_partitions = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    evolve_udf = make_row_udf(
        partial(_evolve_island, capacity, config), _ISLAND_STATE_SCHEMA
    )
    island_id = F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias(
        "island"
    )
    island_inputs = shards.select(
        "*", island_id, F.array().cast("array<binary>").alias("members")
    )
    for epoch in range(config.epochs):
        islands = (
            island_inputs.repartition(num_partitions, "shard", "island")
            .groupBy("shard", "island")
            .agg(
                F.first("sizes").alias("sizes"),
                F.flatten(F.collect_list("members")).alias("all"),
            )
            .withColumn(
                "evolved", evolve_udf(F.lit(epoch), "shard", "island", "sizes", "all")
            )
        )
        local_members = F.struct("island", F.col("evolved.members").alias("members"))
        migrants = F.struct(
            ((F.col("island") + 1) % config.islands).alias("island"),
            F.slice("evolved.members", 1, 1).alias("members"),
        )
        island_inputs = islands.select(
            "shard", "sizes", F.inline(F.array(local_members, migrants))
        )

    best_bins = F.min(
        F.struct("evolved.cost", F.col("evolved.members")[0].alias("bins"))
    )["bins"]
    deserialize_udf = make_row_udf(partial(np.frombuffer, dtype=np.int32), "array<int>")
    return (
        islands.groupBy("shard")
        .agg(best_bins.alias("bins"))
        .withColumn("bins", deserialize_udf("bins"))
    )


def _evolve_island(
    capacity: int,
    config: EvolutionConfig,
    epoch: int,
    shard: int,
    island_id: int,
    sizes: list[int],
    serialized_members: list[bytes],
) -> tuple:
    """Run one epoch and return an `_ISLAND_STATE_SCHEMA` value. Deterministic on task retry."""
    island = Island(np.array(sizes), capacity, (config.seed, epoch, shard, island_id))
    members = [
        island.packing(np.frombuffer(bins, np.int32))
        for bins in sorted(serialized_members)
    ]
    members = members or island.founders(config.population)
    members = island.evolve(members, config.population, config.generations)
    return list(members[0].cost), [member.bins.tobytes() for member in members]
