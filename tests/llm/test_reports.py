"""Tests that compare each report on a full sample table with a pure Python reference."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from carbonpanel.llm import queries
from carbonpanel.llm.tables import read_table
from carbonpanel.llm.tokens import SEQUENCE_TOKENS, default_tokenizer_file
from carbonpanel.sources.tables import landed_path
from tests.llm import plain


@pytest.fixture(scope="module")
def folder(sample_dir) -> str:
    return sample_dir("0.01")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"] for row in read_landed_table(folder, "documents")
    }


def read_landed_table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(landed_path(data_dir, table_name)).to_pylist()


def index_by_id(report_df) -> dict:
    rows = report_df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def test_source_mix_meets_all_targets(spark, folder, texts):
    source_sizes = Counter()
    allocated_tokens = Counter()
    for row in read_landed_table(folder, "documents"):
        source_sizes[row["source"]] += len(plain.words(row["text"]))
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + index % 3 for index, source in enumerate(sorted_sources)}
    targets = plain.compute_mixture_targets(source_sizes, weights, source_sizes.total())

    report = index_by_id(queries.source_mix(spark, folder))
    for doc_id, text in texts.items():
        row = report[doc_id]
        assert (row.size, row.source_size) == (
            len(plain.words(text)),
            source_sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        allocated_tokens[row.source] += row.taken
    assert dict(allocated_tokens) == pytest.approx(targets, abs=0.51)


def test_chat_round_trip_preserves_conversations(spark, folder):
    def get_sort_key(row: dict) -> tuple:
        return (
            row["turn"] is None,
            row["turn"] or 0,
            row["role"] or "",
            row["text"] or "",
        )

    chats = defaultdict(list)
    for row in sorted(read_landed_table(folder, "conversations"), key=get_sort_key):
        chats[row["conv_id"]].append(get_sort_key(row)[2:])
    report = index_by_id(
        queries.chat_round_trip(read_table(spark, folder, "conversations"))
    )
    assert report.keys() == chats.keys()
    for conv_id, turns in chats.items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected = (
            len(turns),
            plain.sha256(full_text),
            len(loss_text),
            plain.sha256(loss_text),
        )
        assert report[conv_id][1:5] == expected


def test_url_verdict_uses_longest_matching_rule_or_falls_back_to_score(spark, folder):
    report = index_by_id(queries.url_verdicts(spark, folder))
    for page in read_landed_table(folder, "pages"):
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (page["url"] or "").partition("://")[2]
        ).groups()
        host = host.encode().lower().decode()
        matching_rules = [
            (rule.name, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        row = report[page["page_id"]]
        score_fallback = (None, "block" if row.block_score > 0.5 else "allow")
        assert row[1:5] == (
            host,
            path,
            *max(matching_rules, key=lambda rule: len(rule[0]), default=score_fallback),
        )
    gambling_scores = [
        row.block_score for row in report.values() if "casino" in row.host
    ]
    assert gambling_scores and min(gambling_scores) > 0.5
    assert sum(row.block_score > 0.5 for row in report.values()) < 0.15 * len(report)


def test_quality_metrics_are_computed_on_full_texts(spark, folder, texts):
    report = index_by_id(queries.quality_verdicts(spark, folder))
    for doc_id, text in texts.items():
        row, expected = report[doc_id], plain.compute_quality_metrics(text)
        assert {name: row[name] for name in expected} == expected
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_simhash_groups_match_brute_force(spark, folder, texts):
    fingerprints = {
        doc_id: plain.simhash(text) for doc_id, text in sorted(texts.items())
    }
    roots = plain.cluster_by_hamming_distance(fingerprints.values())
    component_ids = {}
    expected = {
        doc_id: (
            doc_id,
            f"{fingerprint:016x}",
            component_ids.setdefault(roots[fingerprint], doc_id),
        )
        for doc_id, fingerprint in fingerprints.items()
    }
    assert index_by_id(queries.simhash_groups(spark, folder)) == expected


def test_packing_covers_all_tokens_with_near_optimal_sequence_count(
    spark, folder, texts
):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    encodings = tokenizer.encode_batch(
        [t or "" for t in texts.values()], add_special_tokens=False
    )
    tokens_by_doc = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    sequence_lengths = Counter()
    packed_token_counts = Counter()
    for piece in sorted(
        queries.packed_pieces(spark, folder).collect(), key=lambda p: p.offset
    ):
        piece_tokens = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(piece_tokens)
        assert piece.piece == 0 or piece.length == SEQUENCE_TOKENS
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        packed_token_counts[piece.doc_id] += piece.length
    assert packed_token_counts == {
        doc_id: len(doc_tokens) for doc_id, doc_tokens in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= SEQUENCE_TOKENS
    assert len(sequence_lengths) <= math.ceil(
        1.01 * sequence_lengths.total() / SEQUENCE_TOKENS
    )
