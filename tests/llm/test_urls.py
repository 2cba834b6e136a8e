"""Tests for URL rules, word segmentation and scoring. All URLs are synthetic."""

from __future__ import annotations

import math
from itertools import combinations, pairwise
from random import Random

import pytest

from carbonpanel.llm.queries import URL_RULES
from carbonpanel.llm.urls import filter_urls, segment
from carbonpanel.operators.bounded import create_small_df
from tests.llm.corpus import sort_rows, add_conflicting_columns

WORDS = "best online royal garden news daily recipes alphabets school test"


@pytest.fixture
def judge(spark):
    def classify_urls(urls: list[str | None], **kwargs) -> list:
        pages_df = create_small_df(spark, zip(urls), "url STRING")
        pages_df = add_conflicting_columns(pages_df, "_address", "word", "host")
        corpus_df = create_small_df(
            spark, [(f"{WORDS}. " * 20,), (None,)], "text STRING"
        )
        return filter_urls(pages_df, corpus_df, **kwargs).collect()

    return classify_urls


def test_viterbi_finds_most_likely_segmentation():
    rng = Random(1)
    counts = {
        "".join(rng.choices("abc", k=rng.randint(1, 4))): n + 1 for n in range(25)
    }

    def compute_cost(words: list[str]) -> float:
        return sum(
            math.log(1_000 / counts.get(word, 10.0 ** -len(word))) for word in words
        )

    for text in ("".join(rng.choices("abcd", k=9)) for _ in range(30)):
        split_points = (
            offsets for n in range(9) for offsets in combinations(range(1, 9), n)
        )
        candidates = (
            [text[start:end] for start, end in pairwise([0, *offsets, 9])]
            for offsets in split_points
        )
        actual = segment(text, counts, 1_000)
        assert ("".join(actual), compute_cost(actual)) == (
            text,
            pytest.approx(min(map(compute_cost, candidates))),
        )


def test_applies_longest_matching_rule_and_falls_back_to_word_scores(judge):
    long_name = "ab" * 3_000
    cases = [
        (
            "ws://A.Example.COM/en/x?://b#c",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "ws://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://royalcasino.com/", "royalcasino.com", "/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("ftp://net/fr/", "net", "/fr/", "net/fr/", "block"),
        ("http://É.net/FR/", "É.net", "/FR/", None, "allow"),
        *[
            (
                "http://bestonlinecasino.test/",
                "bestonlinecasino.test",
                "/",
                None,
                "block",
            )
        ]
        * 2,
        ("http://onlinecasinobets.test/", "onlinecasinobets.test", "/", None, "block"),
        ("http://schoolalphabets.net/", "schoolalphabets.net", "/", None, "allow"),
        ("http://10.0.0.1/", "10.0.0.1", "/", None, "allow"),
        (f"http://{long_name}/{long_name}", long_name, f"/{long_name}", None, "allow"),
        *((url, "", "", None, "allow") for url in (None, "", "example.com/en/")),
    ]
    classified_rows = judge([url for url, *_ in cases], rules=URL_RULES)
    actual = (
        (row.url, row.host, row.path, row.rule, row.verdict) for row in classified_rows
    )
    assert sort_rows(actual) == sort_rows(cases)
    assert {(row["_address"], row.word) for row in classified_rows} == {
        ("mine", "mine")
    }


def test_scores_match_multinomial_naive_bayes(spark, judge):
    labelled_urls = [
        ("x://royalonline/royal", True),
        ("x://dailynews", False),
        ("x://best", None),
    ]
    labelled_urls += [("x://gardennews", False)] * 2
    examples_df = create_small_df(spark, labelled_urls, "url STRING, blocked BOOLEAN")
    (row,) = judge(["x://royalnews/royal/school"], examples=examples_df)
    # With 5 distinct words and 7 tokens, a word that occurs twice has a smoothing term of 10 / 7.
    seen, unseen = 2 + 10 / 7, 10 / 7
    odds = 2 / 3 * ((seen / 8) / (unseen / 9)) ** 2 * (unseen / 8) / (seen / 9)
    assert (row.block_score, row.verdict) == (pytest.approx(odds / (1 + odds)), "block")
