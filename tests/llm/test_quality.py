"""Tests for quality metrics and the filter cascade. The low-quality texts are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from carbonpanel.llm import quality
from carbonpanel.llm.queries import QUALITY_METRICS
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    generate_text,
    add_conflicting_columns,
)


def test_metrics_match_python_reference(spark):
    rng = Random(1)
    fragments = ["a", "b", "ab", "é#", "<|>", " ", " ", " ", "\n", "\r\n", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(500)]
    texts += [*EDGE_CASE_TEXTS, generate_text(1, 50_000) * 2, "la " * 50_000]
    docs_df = add_conflicting_columns(
        documents(spark, enumerate(texts)), "n_words", "_verdict", "kept"
    )
    quality_df = quality.evaluate_quality(docs_df, report=QUALITY_METRICS)
    actual = [
        row[1:]
        for row in collect_sorted_rows(
            quality_df, "doc_id", *QUALITY_METRICS, "_verdict"
        )
    ]
    assert actual == [
        (*plain.compute_quality_metrics(text).values(), "mine") for text in texts
    ]
    assert "Exchange" not in get_physical_plan(quality_df)
    assert_no_python_udfs(quality_df)


def test_each_rule_rejects_matching_low_quality_text(spark):
    valid_text = generate_text(1, 100)
    cases = [
        (valid_text, None),
        (valid_text, None),
        (generate_text(1, 50), None),
        (generate_text(1, 49), "too_short"),
        (None, "too_short"),
        (f"{valid_text} {valid_text}", "repetitive"),
        (valid_text.replace(" ", "$ ", 11), "symbols"),
        (valid_text.replace(" ", "abcdef "), "word_length"),
        (valid_text.replace(" ", "\nmenu\n", 9), "repeated_lines"),
        (valid_text.upper(), "shouting"),
        (valid_text.replace(" ", "123 "), "numbers"),
        (valid_text.replace(" ", " --- ", 30), "letterless_words"),
        (f"{valid_text} Lorem ipsum", "placeholder"),
    ]
    quality_df = quality.evaluate_quality(
        documents(spark, [(None, text) for text, _ in cases])
    )
    expected = [(text, reason, reason is None) for text, reason in cases]
    assert [
        (row.text, row.rejected_by, row.kept) for row in quality_df.collect()
    ] == expected


def test_orders_rules_by_marginal_rejections_per_cost(spark):
    def build_slow_predicate(doc, letters: str):
        return (F.sha2(F.repeat(doc.text, 20_000), 512) != "") & doc.text.isin(*letters)

    rules = [
        quality.QualityRule(
            "overlapping", lambda doc: build_slow_predicate(doc, "abc")
        ),
        quality.QualityRule("costly", lambda doc: build_slow_predicate(doc, "d")),
        quality.QualityRule("cheap", lambda doc: doc.text.isin(*"abc")),
    ]
    steps = quality.plan_cascade(documents(spark, enumerate("abcde" * 400)), rules)
    assert [step.rule.name for step in steps] == ["cheap", "costly", "overlapping"]
    assert [step.rejected_share for step in steps] == pytest.approx([0.6, 0.5, 0])


def test_cascade_short_circuits_after_rejection(spark, monkeypatch):
    raising_rule = quality.QualityRule(
        "trap", lambda doc: F.assert_true(doc["n_words"] >= 50).isNotNull()
    )
    steps = [
        quality.PlannedRule(rule, 0, 0) for rule in (quality.TOO_SHORT, raising_rule)
    ]
    monkeypatch.setattr(quality, "plan_cascade", lambda *args: steps)
    quality_df = quality.evaluate_quality(
        documents(spark, [(1, "short"), (2, generate_text(1, 60))])
    )
    assert collect_sorted_rows(quality_df, "doc_id", "kept") == [(1, False), (2, True)]
