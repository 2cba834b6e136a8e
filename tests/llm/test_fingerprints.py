"""Tests for closed syncmer fingerprints: k-mer selection, similarity and shared passages."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from carbonpanel.llm.fingerprints import (
    SyncmerConfig,
    digest,
    fingerprint_documents,
    jaccard_similarity,
)
from carbonpanel.operators.bounded import create_small_df
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    generate_text,
    add_conflicting_columns,
)


def find_closed_syncmers(words: list[str], k: int, s: int) -> list[int]:
    def compute_signed_hash(smer: str) -> int:
        seed = 42
        for word in smer.split(" "):
            seed = xxh64_intdigest(word.encode(), seed)
        return seed - 2**64 * (seed >= 2**63)

    smer_hashes = [compute_signed_hash(smer) for smer in plain.build_ngrams(words, s)]
    return [
        pos
        for pos in range(len(words) - k + 1)
        if min(smer_hashes[pos : pos + k - s + 1])
        in (smer_hashes[pos], smer_hashes[pos + k - s])
    ]


@pytest.fixture
def compare(spark):
    def compare_pairs(*pairs: tuple[str | None, str | None]) -> list[tuple]:
        config = SyncmerConfig()
        pairs_df = create_small_df(spark, pairs, "a STRING, b STRING")
        fingerprints_df = pairs_df.select(
            *(config.fingerprint(name).alias(name) for name in "ab")
        )
        a, b = F.col("a"), F.col("b")
        result_df = fingerprints_df.select(
            jaccard_similarity(a, b),
            digest(a) == digest(b),
            config.shared_passages(a, b),
        )
        return list(map(tuple, result_df.collect()))

    return compare_pairs


@pytest.mark.parametrize(("k", "s"), [(5, 2), (3, 1), (12, 3)])
def test_anchors_are_closed_syncmers(spark, k, s):
    texts = [
        generate_text(1, 40_000),
        "la " * 30,
        *(generate_text(n, n) for n in range(15)),
    ]
    fingerprints_df = fingerprint_documents(
        documents(spark, enumerate(texts)), SyncmerConfig(k, s)
    )
    actual = [
        positions
        for _, positions in collect_sorted_rows(
            fingerprints_df, "doc_id", "fingerprint.position"
        )
    ]
    assert actual == [
        find_closed_syncmers(plain.words(text), k, s) or [0] for text in texts
    ]
    assert len(actual[0]) / 40_000 == pytest.approx(2 / (k - s + 1), rel=0.05)


def test_fingerprints_edge_cases_without_python_udfs_or_shuffle(spark):
    docs_df = add_conflicting_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]), "fingerprint"
    )
    fingerprints_df = fingerprint_documents(docs_df)
    digests = [
        row[0] for row in fingerprints_df.select(digest(F.col("fingerprint"))).collect()
    ]
    assert (len(digests), len(set(digests))) == (14, 5)
    assert "Exchange" not in get_physical_plan(fingerprints_df)
    assert_no_python_udfs(fingerprints_df)


def test_jaccard_similarity_reflects_text_overlap(compare):
    first, second, third = (generate_text(seed, 2_000) for seed in range(3))
    cjk_text = "".join(chr(0x4E00 + 7 * n) for n in range(600))
    same, blank, half_overlap, unspaced, unrelated = compare(
        (first, first.replace(" ", "\n ")),
        (None, " "),
        (f"{first} {second}", f"{first} {third}"),
        (cjk_text[:400], cjk_text[200:]),
        (first, second),
    )
    assert same[:2] == blank[:2] == (1, True)
    assert half_overlap[:2] == (pytest.approx(1 / 3, abs=0.03), False)
    assert unspaced[0] == pytest.approx(1 / 3, abs=0.05)
    assert unrelated == (0, False, [])


def test_locates_moved_passages_in_both_texts(compare):
    first = generate_text(1, 100)
    second = generate_text(2, 200)
    ((_, _, passages),) = compare(
        (
            f"{generate_text(3, 10)} {first} {second}",
            f"{second} {generate_text(4, 33)} {first}",
        )
    )
    assert [passage.other_position - passage.position for passage in passages] == [
        223,
        -110,
    ]
    assert [passage.length for passage in passages] == pytest.approx([100, 200], abs=6)


def test_locates_each_occurrence_of_repeated_passage_in_full(compare):
    text = generate_text(1, 100)
    repeated_text = f"{text} {generate_text(2, 50)} {text}"
    prefixed_text = f"{generate_text(1, 30)} {generate_text(3, 20)} {text}"
    left_matches, right_matches, prefix_matches, periodic_matches = (
        passages
        for _, _, passages in compare(
            (repeated_text, text),
            (text, repeated_text),
            (text, prefixed_text),
            ("la " * 20_000,) * 2,
        )
    )
    assert [passage.position - passage.other_position for passage in left_matches] == [
        0,
        150,
    ]
    assert [
        passage.other_position - passage.position
        for passage in right_matches + prefix_matches
    ] == [0, 150, 0, 50]
    lengths = [
        passage.length for passage in left_matches + right_matches + prefix_matches
    ]
    assert lengths == pytest.approx([100, 100, 100, 100, 30, 100], abs=6)
    assert periodic_matches == [(0, 0, 20_000)]


def test_passages_match_in_both_texts_and_cover_all_shared_anchors(compare):
    rng = Random(0)
    pairs = [
        [rng.choices("ab", k=rng.randint(10, 80)) for _ in range(2)] for _ in range(100)
    ]
    results = compare(*((" ".join(a), " ".join(b)) for a, b in pairs))
    for (a, b), (_, _, passages) in zip(pairs, results, strict=True):
        assert passages == sorted(set(passages))
        assert all(
            a[pos : pos + n] == b[other_pos : other_pos + n]
            for pos, other_pos, n in passages
        )
        for side, (words, other_words) in enumerate([(a, b), (b, a)]):
            for pos in find_closed_syncmers(words, 5, 2):
                is_covered = any(
                    0 <= pos - passage[side] <= passage.length - 5
                    for passage in passages
                )
                assert is_covered == (
                    "".join(words[pos : pos + 5]) in "".join(other_words)
                )
