"""Tests for the toxicity classifier. The insults are made-up nonsense words."""

from __future__ import annotations

import math

import numpy as np
import pytest

from carbonpanel.llm import logistic, toxicity
from carbonpanel.llm.logistic import fit_logistic, sigmoid
from carbonpanel.operators.bounded import create_small_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

INSULTS = ["zorchface", "zorchhead", "Zorching"]
ROWS = [
    (n, generate_text(n, 40) + f" {INSULTS[n % 3]}" * (n % 5 == 0)) for n in range(400)
]


@pytest.fixture
def train(spark):
    def train_on_labels(labels: list[tuple], **kwargs) -> toxicity.ToxicityModel:
        corpus_df = add_conflicting_columns(
            documents(spark, [*ROWS, (None, "zorch"), (400, None)]), "toxic"
        )
        labels_df = create_small_df(spark, labels, "doc_id BIGINT, toxic INT")
        return toxicity.train_toxicity(corpus_df, labels_df, **kwargs)

    return train_on_labels


def test_counts_use_all_labels_and_unseen_variants_are_detected_at_any_position(
    spark, train
):
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (400, 0),
    ]
    model = train(labels, max_fit_rows=100)
    assert model.ratios.max() == pytest.approx(math.log(81 / 82) - math.log(1 / 323))

    long_text = generate_text(999, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(998, 50),
        long_text,
        "you ZORCHES",
        f"{long_text} zorchy",
    ]
    corpus_df = add_conflicting_columns(
        documents(spark, [*enumerate(texts)] * 2), "score"
    )
    scored_rows = collect_sorted_rows(
        toxicity.score_toxicity(corpus_df, model), "doc_id", "predicted", "score"
    )[::2]
    assert [predicted for _, predicted, _ in scored_rows] == [0] * 9 + [1] * 2
    assert 0 < scored_rows[0][2] == scored_rows[1][2] < 0.5
    filtered_df = toxicity.drop_toxic(corpus_df, model)
    assert collect_sorted_rows(filtered_df, "doc_id", "score") == sorted(
        [(n, "mine") for n in range(9)] * 2
    )


def train_model(spark, examples: list[tuple[str, int]]) -> toxicity.ToxicityModel:
    examples_df = documents(
        spark, [(n, *example) for n, example in enumerate(examples)], "toxic INT"
    )
    return toxicity.train_toxicity(examples_df, examples_df.select("doc_id", "toxic"))


def test_duplicates_do_not_affect_model_or_recall(spark):
    examples = [(text, int(n % 5 == 0)) for n, text in ROWS]
    duplicates = [
        (f"{generate_text(500, 400)} zorchface", 1),
        (generate_text(501, 400), 0),
    ]
    baseline, model = (
        train_model(spark, examples + duplicates * repeats)
        for repeats in (1, len(examples))
    )

    holdout_rows = [
        (n, generate_text(n, 40) + f" {INSULTS[n % 3]}" * (n % 2))
        for n in range(600, 700)
    ]
    scored_df = toxicity.score_toxicity(documents(spark, holdout_rows), model)
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [
        (n, n % 2) for n, _ in holdout_rows
    ]
    assert model.buckets.tolist() == baseline.buckets.tolist()
    assert [*model.ratios, *model.weights] == pytest.approx(
        [*baseline.ratios, *baseline.weights]
    )


def test_all_toxic_only_ngrams_get_positive_weights(spark):
    letters = np.random.default_rng(0).choice(list("cfhjpqwxz"), (300, 12))
    insults = ["".join(word) for word in letters]
    toxic_examples = [
        (" ".join([generate_text(n, 5), *insults[n % 5 :: 5]]), 1) for n in range(100)
    ]
    model = train_model(
        spark, toxic_examples + [(generate_text(n, 5), 0) for n in range(100)]
    )
    toxic_only_buckets = buckets(" ".join(insults)) - buckets(
        " ".join(generate_text(n, 5) for n in range(100))
    )
    assert len(toxic_only_buckets) > 5_000
    assert len(toxic_only_buckets - set(model.buckets[model.weights > 0].tolist())) == 0


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 0), (2, 1), (3, 0)]])
def test_drops_no_documents_with_insufficient_labels(spark, train, labels):
    assert toxicity.drop_toxic(documents(spark, ROWS[:20]), train(labels)).count() == 20


def buckets(text: str | None) -> set[int]:
    return set(np.concatenate(list(toxicity.iter_ngram_buckets(text))).tolist())


@pytest.mark.parametrize("stretch", [1, 7])
def test_preserves_ngrams_across_chunk_boundaries(monkeypatch, stretch):
    expected = buckets(generate_text(1, 30))
    monkeypatch.setattr(toxicity, "CHARS_AT_ONCE", stretch)
    assert buckets(generate_text(1, 30)) == expected


def test_word_ngrams_are_independent_of_context():
    assert buckets('You,\t"Zorché"! z*rch') == buckets("you") | buckets(
        "zorché"
    ) | buckets("z*rch")
    assert len(buckets("you")) == len({" yo", "you", "ou ", " you", "you ", " you "})
    assert buckets("z*rch") != buckets("z rch")
    assert buckets(None) == buckets(" ...\n") == set()


@pytest.mark.parametrize("block", [1, 50, 2**20])
def test_logistic_regression_converges_to_zero_gradient(monkeypatch, block):
    monkeypatch.setattr(logistic, "ENTRIES_AT_ONCE", block)
    rng = np.random.default_rng(0)
    feature_mask = rng.random((300, 8)) < 0.3
    values = rng.normal(size=8)
    design = feature_mask * values
    sample_weights = rng.uniform(0.5, 2, 300)
    labels = rng.random(300) < sigmoid(design.sum(axis=1))
    weights, intercept = fit_logistic(
        [*map(np.flatnonzero, feature_mask)], values, labels, sample_weights, 2.0
    )
    errors = sample_weights * (sigmoid(design @ weights + intercept) - labels)
    assert [errors.sum(), *(errors @ design + 2 * weights)] == pytest.approx(
        [0] * 9, abs=0.05
    )
