"""Tests that data mixing meets each source's token budget exactly."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from carbonpanel.llm.mixing import allocate_tokens, assign_cyclic_weights, mix_documents
from carbonpanel.llm.prefix_sums import with_prefix_sum
from carbonpanel.operators.bounded import create_small_df
from tests.comparing import collect_sorted_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

ROWS = [
    *((n, generate_text(n, 1 + n % 23), "big") for n in range(120)),
    *((200 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)),
    *[(300, generate_text(1, 7), "copies")] * 40,
    *((None, generate_text(n, 9), None) for n in range(30)),
    (400, generate_text(2, 30_000), "long"),
    (401, None, "void"),
    (402, "never wanted", "unlisted"),
]
WEIGHTS = {"big": 7, "odd": 3, "copies": 1, None: 2, "long": 4, "void": 5}


@pytest.fixture
def weights(spark):
    return create_small_df(spark, WEIGHTS.items(), "source STRING, weight INT")


def test_prefix_sums_span_range_partitions_with_tied_sort_keys(spark):
    rows = [("tied", 0, 2)] * 300 + [
        (None, key, 1 + (key or 0)) for key in (None, *range(50))
    ]
    input_df = create_small_df(spark, rows, "grp STRING, key INT, _range BIGINT")
    result_df = with_prefix_sum(input_df, "before", F.col("_range"), ["key"], ["grp"])
    assert collect_sorted_rows(result_df.filter("grp = 'tied'"), "before") == [
        (n,) for n in range(0, 600, 2)
    ]
    expected = dict(zip([*range(50), None], accumulate(range(51)), strict=True))
    assert (
        dict(collect_sorted_rows(result_df.filter("grp IS NULL"), "key", "before"))
        == expected
    )
    assert max(
        collect_sorted_rows(result_df.groupBy(F.spark_partition_id()).count(), "count")
    ) < (100,)


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources_df = create_small_df(
        spark, [(s,) for s in ("b", None, "Z", "é", "b", "")], "source STRING"
    )
    assert dict(collect_sorted_rows(assign_cyclic_weights(sources_df))) == {
        "": 1,
        "Z": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_allocation_meets_source_targets_regardless_of_partitioning(spark, weights):
    docs_df = add_conflicting_columns(
        documents(spark, ROWS, "source STRING"), "row", "draw", "taken"
    )
    allocated_df = allocate_tokens(docs_df, weights, total=3_000)
    rows = allocated_df.collect()
    source_sizes = Counter()
    allocated_tokens = Counter()
    for row in rows:
        assert row.size == len(plain.words(row.text))
        assert 0 <= row.taken <= 3 * row.size
        source_sizes[row.source] += row.size
        allocated_tokens[row.source] += row.taken

    targets = plain.compute_mixture_targets(
        {source: source_sizes[source] for source in WEIGHTS}, WEIGHTS, 3_000
    )
    assert targets["odd"] == 3 * source_sizes["odd"]
    assert len(rows) == len(ROWS)
    assert {(row.row, row.draw, row["odd.name"]) for row in rows} == {("mine",) * 3}
    assert {row.source: row.source_size for row in rows} == dict(source_sizes)
    assert {row.source: row.target for row in rows} == pytest.approx(
        targets | {"unlisted": 0}
    )
    assert dict(allocated_tokens) == {
        source: round(targets.get(source, 0)) for source in source_sizes
    }

    repartitioned_df = allocate_tokens(docs_df.repartition(5), weights, total=3_000)
    assert collect_sorted_rows(
        repartitioned_df, "doc_id", "text", "taken"
    ) == collect_sorted_rows(allocated_df, "doc_id", "text", "taken")


def test_mixing_repeats_full_epochs_and_truncates_one_document(spark):
    texts = {n: f" w{n}\tb\n c d " for n in range(10)}
    rows = [(*row, "s", len(row[1])) for row in texts.items()]
    docs_df = documents(spark, rows, "source STRING, n_chars LONG")
    weights_df = create_small_df(spark, [("s", 1)], "source STRING, weight INT")
    mixed_rows = mix_documents(
        docs_df, weights_df, total=94, epoch_column="epoch"
    ).collect()
    assert Counter(row.epoch for row in mixed_rows) == {0: 10, 1: 10, 2: 4}
    (truncated,) = (row for row in mixed_rows if row.text != texts[row.doc_id])
    assert (truncated.text, truncated.n_chars, truncated.epoch) == (
        f" w{truncated.doc_id}\tb",
        5,
        2,
    )
    assert sorted(row.doc_id for row in mixed_rows if row.epoch == 2) != [0, 1, 2, 3]
