"""Tests for tokenization, genetic bin packing and decoding of packed sequences."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from carbonpanel.llm import packing, tokens
from carbonpanel.llm.genetic import Island
from carbonpanel.operators.bounded import create_small_df
from tests.comparing import collect_sorted_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    add_conflicting_columns,
)

PIECES_SCHEMA = "doc_id BIGINT, piece INT, length BIGINT"


def generate_triplet_sizes(num_bins: int) -> list[int]:
    """Generate sizes that exactly fill `num_bins` bins of 100 but are hard to pack greedily."""
    rng = Random(1)
    pairs = [(rng.randint(38, 48), rng.randint(25, 27)) for _ in range(num_bins)]
    return sorted(
        (size for a, b in pairs for size in (a, b, 100 - a - b)), reverse=True
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piece_token_ids_match_tokenizer(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "BYTES_AT_ONCE", 5_000)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = Random(2)
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u202f\u3000",
        *"  \nàÅé😀日",
        "'s",
        "'",
        "ll",
    ]
    fragments += ["the", "12", ".", "<|endoftext|>", "<|"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2_000)]
    texts += [*EDGE_CASE_TEXTS, generate_text(1, 20_000), " a" * 63, " a" * 64]
    rows = [*enumerate(texts), *[(None, "b")] * 2]

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, stop in enumerate(range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)):
            piece_tokens = ids[max(stop - 64, 0) : stop]
            checksum = zlib.crc32(np.array(piece_tokens, "<u4").tobytes())
            expected.append(
                (
                    doc_id,
                    piece,
                    stop - len(piece_tokens),
                    len(piece_tokens),
                    checksum,
                    piece_tokens,
                )
            )
    pieces_df = tokens.tokenize_pieces(
        add_conflicting_columns(documents(spark, rows), "piece"), tokenizer_path, 64
    )
    assert sort_rows(pieces_df.collect()) == sort_rows(expected)


def test_crossover_injects_whole_bins_and_reinserts_displaced_items():
    island = Island(np.array([6, 5, 5, 4]), 10, [0])
    suboptimal, optimal = (
        island.packing(np.array(bins, np.int32))
        for bins in ([0, 1, 2, 1], [0, 1, 1, 0])
    )
    assert island.crossover(suboptimal, optimal).fills.tolist() == [10, 10]
    assert suboptimal.bins.tolist() == [0, 1, 2, 1]


def test_evolution_beats_best_fit_decreasing_without_exceeding_capacity():
    sizes = generate_triplet_sizes(40)
    island = Island(np.array(sizes), 100, [0])
    initial_population = island.founders(6)
    final_population = island.evolve(initial_population, 6, 100)
    assert len(initial_population[0].fills) == plain.best_fit_decreasing(sizes, 100)
    assert len(final_population[0].fills) < min(
        len(individual.fills) for individual in initial_population
    )
    assert all(
        0 < load <= 100 for individual in final_population for load in individual.fills
    )


def test_packing_is_contiguous_and_independent_of_partitioning(spark):
    sizes = generate_triplet_sizes(80)
    rows = [*((n, 0, size) for n, size in enumerate(sizes)), *[(None, 0, 100)] * 3]
    pieces_df = add_conflicting_columns(
        create_small_df(spark, rows, PIECES_SCHEMA), "row", "item", "offset"
    )
    config = packing.EvolutionConfig(shard_pieces=100, generations=20)
    columns = ("sequence_id", "offset", "length", "row")
    packed_rows, repartitioned_rows = (
        collect_sorted_rows(packing.pack_pieces(df, 100, config), *columns)
        for df in (pieces_df, pieces_df.repartition(5))
    )
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length, passthrough_value in packed_rows:
        assert (offset, passthrough_value) == (sequence_lengths[sequence_id], "mine")
        sequence_lengths[sequence_id] += length
    assert packed_rows == repartitioned_rows
    assert (len(packed_rows), max(sequence_lengths.values())) == (len(rows), 100)
    assert len(sequence_lengths) - 3 < plain.best_fit_decreasing(sizes, 100)


def test_sequences_decode_to_original_documents(spark):
    texts = [generate_text(n, n) for n in range(12)] * 2
    packed_df = packing.pack_documents(documents(spark, enumerate(texts)), capacity=80)
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer_file())
    decoded = {}
    for sequence in packing.assemble_sequences(packed_df).collect():
        stops = [*sequence.offsets[1:], len(sequence.ids)]
        for doc_id, start, stop in zip(
            sequence.doc_ids, sequence.offsets, stops, strict=True
        ):
            decoded[doc_id] = tokenizer.decode(sequence.ids[start : stop - 1])
    assert decoded == dict(enumerate(texts))


def test_rejects_piece_exceeding_sequence_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.pack_pieces(create_small_df(spark, [(1, 0, 11)], PIECES_SCHEMA), 10)
