"""Tests that substring deduplication matches a brute-force comparison of all windows."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from carbonpanel.llm.substrings import (
    DIFFERENCE_COVERS,
    AnchorScheme,
    remove_repeated_passages,
)
from tests.comparing import collect_sorted_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    add_conflicting_columns,
)


def assert_matches_reference(spark, rows: plain.Documents, window: int) -> None:
    deduplicated_rows = remove_repeated_passages(
        documents(spark, rows), window
    ).collect()
    expected = (
        (
            doc_id,
            retained_words,
            len(plain.words(text)),
            len(plain.words(text)) - len(retained_words),
        )
        for (doc_id, text), retained_words in zip(
            rows, plain.remove_duplicate_windows(rows, window), strict=True
        )
    )
    actual = (
        (row.doc_id, plain.words(row.text), row.n_words, row.n_removed)
        for row in deduplicated_rows
    )
    assert sort_rows(actual) == sort_rows(expected)


def test_difference_covers_generate_all_residues():
    for period, cover in DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(AnchorScheme(50).positions(10_000)) < 10_000 / 5


def test_detects_full_windows_at_any_alignment_and_ignores_shorter_matches(spark):
    rows = [(n, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)]
    for shift in range(31):
        for length in (49, 50):
            passage = generate_text(1_000 * length + shift, length)
            for offset in range(0, 31, 3):
                padding = generate_text(len(rows), (shift + offset) % 31)
                rows.append(
                    (
                        len(rows),
                        f"{padding}\n{passage} {generate_text(-len(rows) - 9_000, offset)}",
                    )
                )
    long_text = generate_text(7, 60_000)
    rows += [
        (5_000, long_text),
        (5_001, f"new {long_text}"),
        (None, long_text),
        (5_000, long_text),
        (5_000, long_text[99:]),
    ]
    assert_matches_reference(spark, rows, 50)


@pytest.mark.parametrize("window", [1, 12])
def test_overlapping_passages_and_duplicate_ids_match_brute_force(spark, window):
    rng = Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(70))) for _ in range(150)]
    rows = [(rng.choice([None, *range(-5, 40)]), text) for text in texts]
    assert_matches_reference(spark, rows, window)


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    passage = generate_text(1, 55)
    continuation = generate_text(2, 20)
    rows = [
        (n, f"own{n}\t {passage}\n{continuation if n > 900 else ''} end{n}\n")
        for n in range(1_500)
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "row", "settled", "n_words"
    )
    deduplicated_df = remove_repeated_passages(docs_df)
    actual = collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "n_removed", "removed", "row", "settled"
    )
    assert actual[0] == (0, rows[0][1], 0, [], "mine", "mine")
    assert actual[1][1:4] == ("own1\t end1\n", 55, [{"start": 1, "end": 56}])
    assert [row[2] for row in actual[1:]] == [55] * 901 + [75] * 598


def test_duplicate_rows_are_distributed_across_tasks(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    passage = generate_text(1, 50)
    repeated_rows = [(1, f"new {passage}"), (2, generate_text(2, 50)), (None, passage)]
    docs_df = documents(spark, [(0, passage), *repeated_rows * 8_000]).repartition(32)
    deduplicated_df = remove_repeated_passages(docs_df)
    partition_counts_df = deduplicated_df.groupBy(
        "doc_id", "n_removed", F.spark_partition_id()
    ).count()
    actual = collect_sorted_rows(
        partition_counts_df.groupBy("doc_id", "n_removed").agg(
            F.sum("count"), F.max("count")
        )
    )
    expected = [(None, 0, 8_000), (0, 0, 1), (1, 50, 8_000), (2, 0, 8_000)]
    assert [row[:3] for row in actual] == expected
    assert max(row[3] for row in actual) <= 4_000
