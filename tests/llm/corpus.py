"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonpanel.operators.bounded import create_small_df
from tests.comparing import get_physical_plan

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}

_SYLLABLES = ["ba", "ré", "ku", "mo", "ñi", "sa", "tö", "ve", "li", "do", "gu", "ny"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "a\x0bb\x0cc\u00a0d\x1ce",
    "😀 日本語 İß\x00",
    "x" * 5_000,
]


def generate_text(seed: int, n_words: int) -> str:
    rng = Random(seed)
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(n_words))


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and any columns in the `extra_schema` DDL string."""
    return create_small_df(
        spark, rows, f"doc_id BIGINT, text STRING{extra_schema and ', '}{extra_schema}"
    ).coalesce(3)


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that collide with an operator's output or helper columns, plus a dotted name."""
    return df.withColumns(dict.fromkeys([*column_names, "odd.name"], F.lit("mine")))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
