"""Tests that SimHash groups match a brute-force pairwise comparison."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from carbonpanel.llm import golay, simhash
from carbonpanel.llm.components import connected_components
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


def flip_random_bits(rng: Random, value: int, num_bits: int, among: int = 64) -> int:
    """Randomly flip `num_bits` of the lowest `among` bits and return a signed 64-bit integer."""
    flipped = (
        value ^ sum(1 << bit for bit in rng.sample(range(among), num_bits))
    ) % 2**64
    return flipped - 2**64 * (flipped >= 2**63)


def test_golay_code_is_perfect():
    assert sorted(golay.compute_syndromes(golay.bit_masks(23, 3))) == list(range(2**11))


def test_fingerprints_within_four_bits_share_key_and_random_ones_rarely_collide():
    rng, golay_keys = Random(1), golay.GolayKeys()

    def get_bucket_keys(fingerprint: int) -> set[int]:
        return set(golay_keys.keys(np.array([fingerprint]))[0].tolist())

    for _ in range(1_500):
        fingerprint = flip_random_bits(rng, rng.getrandbits(64), 0)
        assert get_bucket_keys(fingerprint) & get_bucket_keys(
            flip_random_bits(rng, fingerprint, rng.choice([1, 2, 3, 4, 4, 4]))
        )
    unrelated_keys, _ = golay_keys.keys(
        np.random.default_rng(1).integers(-(2**63), 2**63, 10_000)
    )
    assert len(np.unique(unrelated_keys)) > 0.9999 * len(unrelated_keys)


@pytest.mark.parametrize(
    ("crowded_bucket", "max_distance"), [(16_384, 4), (60, 4), (60, 1)]
)
def test_near_duplicate_edges_yield_same_components_as_brute_force(
    spark, setting, crowded_bucket, max_distance
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 1_000)
    rng = Random(2)
    fingerprints = {
        flip_random_bits(rng, 7 << 61, rng.randrange(6), among=20) for _ in range(120)
    }
    current = 1
    for _ in range(500):
        fingerprints.add(
            current := flip_random_bits(rng, current, rng.choice([1, 3, 4, 4, 5]))
        )
    fingerprints_df = create_small_df(spark, zip(fingerprints), "fingerprint BIGINT")
    edges = (
        simhash.find_near_duplicate_edges(fingerprints_df, max_distance, crowded_bucket)
        .distinct()
        .collect()
    )
    assert plain.find_connected_components(
        fingerprints, edges
    ) == plain.cluster_by_hamming_distance(fingerprints, max_distance)


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = Random(3).sample(range(-50, 50), 40)
    edges = [*zip(chain, chain[1:]), *((9_000, n) for n in range(100, 2_000))]
    edges += [(70, 70), (100, 9_000)]
    components_df = connected_components(
        create_small_df(spark, edges, "node BIGINT, other BIGINT")
    )
    expected = plain.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_rows(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_groups_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "A\tB",
        "É b",
        "a b c d e",
        generate_text(9, 40_000),
        *[generate_text(8, 9)] * 700,
    ]
    for seed in range(6):
        texts += [
            f"{generate_text(seed, 150)} {generate_text(100 + variant, variant % 7)}"
            for variant in range(12)
        ]
    rows = [
        *zip(range(len(texts), 0, -1), texts),
        (None, "a b"),
        (None, "alone"),
        (3, "other"),
    ]
    fingerprints = {text: plain.simhash(text) for text in {text for _, text in rows}}
    roots = plain.cluster_by_hamming_distance(fingerprints.values())
    component_ids = {}
    for doc_id, text in sorted((row for row in rows if row[0]), key=lambda row: row[0]):
        component_ids.setdefault(roots[fingerprints[text]], doc_id)

    groups = simhash.group_near_duplicates(documents(spark, rows)).collect()
    actual = ((row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups)
    expected = (
        (doc_id, fingerprints[text], component_ids.get(roots[fingerprints[text]]))
        for doc_id, text in rows
    )
    assert sort_rows(actual) == sort_rows(expected)
    assert len(set(roots.values())) < len(roots) - 20


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 300) for seed in range(3))
    rows = [
        (5, text_a, "b"),
        (5, text_a, "a"),
        (5, text_a, "a"),
        (6, f"{text_a} more", "a"),
        (None, text_a, "a"),
    ]
    rows += [
        (5, text_b, "a"),
        (None, text_c, None),
        (None, text_c, None),
        (8, None, "a"),
        (9, "", "a"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows, "source STRING"), "key", "row", "fingerprint"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(
        collect_sorted_rows(deduplicated_df, "doc_id", "text", "source")
    ) == sort_rows(
        [(5, text_a, "a"), (5, text_b, "a"), (None, text_c, None), (8, None, "a")]
    )
