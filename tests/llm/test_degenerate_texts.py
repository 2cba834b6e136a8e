"""Tests on long, repetitive texts that can cause regex stack overflows or quadratic runtime.

All texts are synthetic, including the keys and addresses.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carbonpanel.llm import mixing, quality, simhash, substrings, tokens, urls
from carbonpanel.llm.chat import DEFAULT_TEMPLATE, format_chats
from carbonpanel.llm.chat_layouts import records_from_rows
from carbonpanel.llm.fingerprints import fingerprint_documents, jaccard_similarity
from tests.comparing import collect_sorted_rows
from tests.llm import plain
from tests.llm.corpus import documents

TEXTS = [
    " " * 1_100_000 + "end",
    "\n" * 200_000,
    "f" * 200_000,
    "\\<|" * 70_000,
    "again " * 50_000,
    "日" * 50_000,
    "token=" * 30_000,
    "https://a:" * 20_000,
    "\n[" * 100_000,
    "1." * 100_000,
]
WORD_COUNTS = [len(plain.words(text)) for text in TEXTS]


@pytest.fixture
def corpus(spark):
    return documents(spark, enumerate(TEXTS))


def collect_ordered_by_doc_id(df, column) -> list:
    return [value for _, value in sorted(df.select("doc_id", column).collect())]


def test_piece_token_ids_match_tokenizer(corpus):
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer_file())
    actual = [[] for _ in TEXTS]
    for doc_id, _, ids in collect_sorted_rows(
        tokens.tokenize_pieces(corpus), "doc_id", "piece", "ids"
    ):
        actual[doc_id] += ids
    expected = tokenizer.encode_batch(TEXTS, add_special_tokens=False)
    assert all(
        ids == [*encoding.ids, 0]
        for ids, encoding in zip(actual, expected, strict=True)
    )


def test_quality_rules_reject_all_degenerate_texts(corpus):
    quality_df = quality.evaluate_quality(corpus, report=list(quality.METRICS))
    assert collect_ordered_by_doc_id(quality_df, F.struct("n_words", "kept")) == [
        (count, False) for count in WORD_COUNTS
    ]


def test_fingerprints_ignore_trailing_whitespace(corpus):
    fingerprints_df = fingerprint_documents(corpus).withColumnRenamed(
        "fingerprint", "own"
    )
    fingerprints_df = fingerprints_df.withColumn("bits", simhash.simhash(F.col("text")))
    padded_df = fingerprint_documents(
        fingerprints_df.withColumn("text", F.concat("text", F.lit("\t")))
    )
    is_same = (jaccard_similarity(F.col("own"), F.col("fingerprint")) == 1) & (
        F.col("bits") == simhash.simhash(F.col("text"))
    )
    assert collect_ordered_by_doc_id(padded_df, is_same) == [True] * len(TEXTS)


def test_substring_dedup_trims_only_later_duplicates(spark):
    deduplicated_df = substrings.remove_repeated_passages(
        documents(spark, enumerate(TEXTS * 2))
    )
    expected_removed = [
        count * (count >= substrings.WINDOW_WORDS) for count in WORD_COUNTS
    ]
    assert (
        collect_ordered_by_doc_id(deduplicated_df, "n_removed")
        == [0] * len(TEXTS) + expected_removed
    )


def test_mixing_truncates_at_word_boundaries(corpus):
    docs_df = corpus.withColumn("source", F.col("doc_id").cast("string"))
    weights_df = mixing.assign_cyclic_weights(docs_df)
    mixed_df = mixing.mix_documents(
        docs_df, weights_df, total=10 * sum(WORD_COUNTS), max_epochs=1.5
    )
    mixed_word_counts = [0] * len(TEXTS)
    for row in mixed_df.collect():
        mixed_word_counts[row.doc_id] += len(plain.words(row.text))
    assert mixed_word_counts == [count * 3 // 2 for count in WORD_COUNTS]


def test_chat_round_trip_preserves_degenerate_texts(corpus):
    turns_df = corpus.selectExpr(
        "doc_id AS conv_id", "0L AS turn", "'assistant' AS role", "text"
    )
    chats_df = format_chats(records_from_rows(turns_df)).withColumnRenamed(
        "conv_id", "doc_id"
    )
    loss_texts = collect_ordered_by_doc_id(
        chats_df, DEFAULT_TEMPLATE.read_loss(F.col("text"), F.col("loss_spans"))
    )
    assert all(
        actual == expected for actual, expected in zip(loss_texts, TEXTS, strict=True)
    )


def test_url_filter_allows_degenerate_paths(corpus):
    pages_df = corpus.withColumn(
        "url", F.concat(F.lit("https://site.invalid/"), "text")
    )
    assert collect_ordered_by_doc_id(urls.filter_urls(pages_df, corpus), "verdict") == [
        urls.ALLOW
    ] * len(TEXTS)
