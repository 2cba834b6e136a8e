"""Text column expressions implemented with built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    The optimizer may inline a plain column expression at every reference, including inside
    lambdas, where it would be re-evaluated for each array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text on whitespace, returning an empty array for null."""
    normalized = F.regexp_replace(null_to_empty(text), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(normalized, " "), "")


def word_count(text: Column | str) -> Column:
    return F.size(words(text)).cast("long")


def truncate_words(text: Column, max_words: Column) -> Column:
    """Truncate text after `max_words` words, preserving the original whitespace."""
    words_with_whitespace = F.regexp_extract_all(
        text, F.lit(rf"\G[{WHITESPACE_CHARS}]*+[^{WHITESPACE_CHARS}]+"), 0
    )
    return F.array_join(F.slice(words_with_whitespace, 1, max_words.cast("int")), "")


def ngram_hashes(tokens: Column, n: int) -> Column:
    """Return a 64-bit hash of each n-gram in `tokens`, an array that should be bound with `let`."""
    start_tokens = F.slice(tokens, 1, F.greatest(F.size(tokens) - (n - 1), F.lit(0)))
    return F.transform(
        start_tokens,
        lambda token, idx: F.xxhash64(token, *(tokens[idx + i] for i in range(1, n))),
    )


def updated_text_columns(
    documents: DataFrame, row: Column | DataFrame, new_text: Column
) -> dict[str, Column]:
    """Build updates for `text` and, if present, `n_chars`. A null `new_text` changes neither."""
    updates = {"text": F.coalesce(new_text, row["text"])}
    if dict(documents.dtypes).get("n_chars") in ("int", "bigint"):
        updates["n_chars"] = F.coalesce(F.length(new_text), row["n_chars"])
    return updates


def unwrap_row(df: DataFrame, updates: Mapping[str, Column]) -> DataFrame:
    """Expand the `row` struct into top-level columns, adding or replacing those in `updates`.

    Operators nest their input in this struct to avoid name collisions with internal columns.
    """
    row = F.col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")
