"""Mix sources according to target weights, with exact token budgets.

Each document is hashed to get a random sampling key. Prefix sums of document sizes, ordered by
key within each source, locate the cutoff where the source's budget is exhausted. Each document's
key is then compared with that cutoff, so only keys and sizes are sorted and no text is shuffled.
A budget larger than its source is filled with full epochs followed by a partial one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonpanel.llm.columns import (
    truncate_words,
    updated_text_columns,
    unwrap_row,
    word_count,
)
from carbonpanel.llm.prefix_sums import with_prefix_sum
from carbonpanel.operators.bounded import broadcast_if_small
from carbonpanel.operators.lookups import join_lookup
from carbonpanel.storage.scratch import ScratchScope, materialize

MAX_EPOCHS = 3
ALLOCATION_COLUMNS = ("size", "source_size", "target", "taken")


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order, nulls last."""
    sources = documents.select("source").distinct()
    ranked_sources = with_prefix_sum(sources, "place", F.lit(1), ["source"])
    weights = F.lit([float(weight) for weight in cycle])
    return ranked_sources.select(
        "source", weights[F.col("place") % len(cycle)].alias("weight")
    )


def allocate_tokens(
    documents: DataFrame,
    weights: DataFrame,
    total: float | None = None,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Add each document's `size`, `source_size`, source `target` and allocated tokens (`taken`).

    `total` tokens, by default the corpus size, are split across sources according to `weights`
    (source, weight). Each target is capped at `max_epochs` times the source size. The excess is
    redistributed, or left unused if all sources are capped. A source's allocation, including
    repeats, equals its rounded target. `size` is a document's token count, by default its words.

    A null size counts as 0, and a null source is treated as a regular source. Sources without a
    positive weight get no tokens, and duplicate weight entries are summed. Rows with the same
    `doc_id` (including null) and size share a sampling key and are allocated consecutively. The
    result depends only on the input rows and the seed.
    """
    allocation = _compute_allocation(documents, weights, total, max_epochs, seed, size)
    return unwrap_row(allocation, {name: F.col(name) for name in ALLOCATION_COLUMNS})


def mix_documents(
    documents: DataFrame,
    weights: DataFrame,
    total: float | None = None,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
    epoch_column: str | None = None,
) -> DataFrame:
    """Return one row per document and epoch selected by `allocate_tokens`, using word counts.

    At most one row per source is truncated, at a word boundary. Documents without words are
    never selected. If set, `epoch_column` holds each row's zero-based epoch.
    """
    allocation = _compute_allocation(
        documents, weights, total, max_epochs, seed, None
    ).filter("taken > 0")
    epoch_rows = allocation.withColumn(
        "epoch", F.expr("explode(sequence(0, int((taken - 1) div size)))")
    )
    remaining_tokens = F.col("taken") - F.col("epoch") * F.col("size")
    truncated_text = F.when(
        remaining_tokens < F.col("size"),
        truncate_words(F.col("row.text"), remaining_tokens),
    )
    extra_columns = {epoch_column: F.col("epoch")} if epoch_column else {}
    return unwrap_row(
        epoch_rows,
        updated_text_columns(documents, F.col("row"), truncated_text) | extra_columns,
    )


def _compute_allocation(
    documents: DataFrame,
    weights: DataFrame,
    total: float | None,
    max_epochs: float,
    seed: int,
    size: Column | None,
) -> DataFrame:
    """Compute `ALLOCATION_COLUMNS` per document, nesting the input columns in a `row` struct."""
    size = (
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    keyed_documents = documents.select(
        F.struct("*").alias("row"), "source", size.alias("size")
    )
    keyed_documents = keyed_documents.withColumn(
        "draw", F.xxhash64(F.lit(seed), "row.doc_id", "size")
    )
    epoch_plan = broadcast_if_small(
        _plan_epochs(keyed_documents, weights, total, max_epochs)
    )
    with_plan = join_lookup(keyed_documents, epoch_plan, ["source"])

    with_zero_offsets = with_plan.withColumn("tied_before", F.lit(0).cast("long"))
    if epoch_plan.filter("cut_rows > 1").isEmpty():
        with_tie_offsets = with_zero_offsets
    else:
        is_tied = F.expr("draw <=> cut_draw AND cut_rows > 1")
        tied_rows = with_plan.filter(is_tied).withColumn(
            "content", F.xxhash64(F.to_json("row"))
        )
        tied_rows = with_prefix_sum(
            tied_rows, "tied_before", F.col("size"), ["content"], ["source"]
        )
        with_tie_offsets = with_zero_offsets.filter(~is_tied).unionByName(
            tied_rows.drop("content")
        )

    partial_epoch_tokens = F.expr("""CASE WHEN draw < cut_draw THEN size
                WHEN draw = cut_draw THEN least(size, greatest(0, cut_tokens - tied_before))
                ELSE 0 END""")
    return with_tie_offsets.withColumn(
        "taken", F.col("epochs") * F.col("size") + partial_epoch_tokens
    )


def _plan_epochs(
    keyed_documents: DataFrame,
    weights: DataFrame,
    total: float | None,
    max_epochs: float,
) -> DataFrame:
    """Compute each source's full `epochs` and its partial epoch's cutoff key, tokens and rows."""
    with ScratchScope() as scope:
        key_totals = materialize(
            keyed_documents.groupBy("source", "draw").agg(
                F.sum("size").alias("tokens"), F.count("*").alias("rows")
            )
        )
        source_sizes = key_totals.groupBy("source").agg(
            F.sum("tokens").alias("source_size")
        )
        budgets = broadcast_if_small(
            _compute_source_targets(source_sizes, weights, total, max_epochs)
            .withColumn(
                "budget", F.least(F.round("target").cast("long"), F.floor("cap"))
            )
            .selectExpr(
                "source",
                "source_size",
                "target",
                "budget div greatest(source_size, 1) AS epochs",
                "budget % greatest(source_size, 1) AS rest",
            )
        )
        running_totals = with_prefix_sum(
            key_totals, "before", F.col("tokens"), ["draw"], ["source"]
        )
        cutoffs = (
            join_lookup(running_totals, budgets, ["source"])
            .filter("before <= rest AND rest < before + tokens")
            .selectExpr(
                "source",
                "draw AS cut_draw",
                "rest - before AS cut_tokens",
                "rows AS cut_rows",
            )
        )
        return scope.keep(join_lookup(budgets, cutoffs, ["source"]))


def _compute_source_targets(
    source_sizes: DataFrame, weights: DataFrame, total: float | None, max_epochs: float
) -> DataFrame:
    """Split the total by weight, redistributing the excess until no source exceeds its `cap`.

    Uses water-filling: `tokens_per_weight` increases with each iteration that caps more sources.
    """
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        join_lookup(source_sizes, source_weights, ["source"]).withColumns(
            {
                "weight": F.greatest("weight", F.lit(0.0)),
                "cap": F.col("source_size") * float(max_epochs),
            }
        )
    )
    weight = F.col("weight")
    cap = F.col("cap")
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight > cap
        corpus_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            break
        next_tokens_per_weight = (
            (corpus_tokens if total is None else total) - (capped_tokens or 0)
        ) / uncapped_weight
        if next_tokens_per_weight <= tokens_per_weight:
            break
        tokens_per_weight = next_tokens_per_weight
    return sources.withColumn("target", F.least(weight * tokens_per_weight, cap))
