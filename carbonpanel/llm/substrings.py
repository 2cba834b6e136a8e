"""Exact substring deduplication across documents, using difference-cover anchors.

A difference cover modulo a period is a small set of residues whose pairwise differences cover all
residues. For any two occurrences of a window, some offset smaller than the period puts both on
residues in the cover. Hashing a shorter n-gram (an anchor) only at these positions (a fifth of all
positions for 50-word windows) therefore gives any two occurrences an anchor at the same offset.

Shared anchors are then extended, without comparing their occurrences pairwise:

1. Each anchor is extended to its reach: the span covered by all windows that contain it. If that
   matches the reach of its first occurrence, all these windows are duplicates and the anchor is
   `settled`. This resolves exact copies and the interior of every long match.
2. If the reaches differ, a match ends nearby and the anchor is `open`. It is extended one window
   at a time, and these candidate windows are compared across all occurrences, which also finds
   longer matches between two later documents.

Word spans are compared using 128 bits of hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonpanel.llm.columns import updated_text_columns, unwrap_row
from carbonpanel.llm.tasks import Words, make_row_udf, iter_row_chunks
from carbonpanel.operators.lookups import join_salted
from carbonpanel.storage.scratch import ScratchScope, materialize

WINDOW_WORDS = 50

# Perfect difference sets, keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

# The key includes the text hash because rows that share an id may have different texts.
_DOCUMENT_KEY = ("doc_id", "text_hash")
_TRIM_RESULT_SCHEMA = """struct<text: binary, n_words: long, n_removed: long,
                     removed: array<struct<start: int, end: int>>>"""


@dataclass(frozen=True)
class AnchorScheme:
    """Anchor placement for a given window size in words."""

    window: int

    @property
    def period(self) -> int:
        """The largest period whose anchors span at least a third of a window, to stay selective."""
        return max(
            period for period in DIFFERENCE_COVERS if 3 * period <= 2 * self.window + 1
        )

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1

    def positions(self, n_words: int) -> np.ndarray:
        stop = n_words - self.anchor_words + 1 if n_words >= self.window else 0
        candidates = np.add.outer(
            np.arange(0, stop, self.period), DIFFERENCE_COVERS[self.period]
        )
        return candidates[candidates < stop]

    def reach(
        self, positions: list[int] | np.ndarray, n_words: int
    ) -> tuple[np.ndarray, ...]:
        """Return the [start, stop) word range covered by all windows that contain each anchor."""
        offsets = np.asarray(positions, np.int64)
        return np.maximum(offsets - (self.period - 1), 0), np.minimum(
            offsets + self.window, n_words
        )


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every span of `window` words that also occurs in a document with a smaller id.

    Adds `n_words` (the input word count), `n_removed`, and the `removed` spans as zero-based,
    end-exclusive word offsets. Words are removed with their trailing whitespace. Spans are matched
    against the original input, so a passage is kept only in the first document that contains it,
    including any repeats within that document.

    Rows that share a `doc_id` are processed independently and never deduplicated against each
    other. Rows with a null id are excluded from matching. Null texts stay null.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    scheme = AnchorScheme(window)
    keyed = documents.select(
        F.struct("*").alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    text = F.col("row.text").cast("binary")
    texts = keyed.filter("doc_id IS NOT NULL").select(
        *_DOCUMENT_KEY, text.alias("text")
    )
    duplicate_counts = (
        keyed.groupBy(*_DOCUMENT_KEY)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    repeats = _find_repeats(texts, duplicate_counts, scheme)

    trim_udf = make_row_udf(partial(_trim, scheme), _TRIM_RESULT_SCHEMA)
    trimmed = join_salted(keyed, repeats, _DOCUMENT_KEY, "copies").select(
        "row", trim_udf(text, "settled", "windows").alias("trimmed")
    )
    text_columns = updated_text_columns(
        documents, F.col("row"), F.col("trimmed.text").cast("string")
    )
    stats_columns = {
        name: F.col("trimmed")[name] for name in ("n_words", "n_removed", "removed")
    }
    return unwrap_row(trimmed, text_columns | stats_columns)


def _find_repeats(
    texts: DataFrame, duplicate_counts: DataFrame, scheme: AnchorScheme
) -> DataFrame:
    """Find each document's `settled` anchors (entire reach repeated) and other repeated `windows`.

    Duplicate rows are always included with their `copies` count, so that joins can salt their keys.
    """
    with ScratchScope() as scope:
        with ScratchScope() as anchor_scope:
            seeds = anchor_scope.keep(
                _match_anchor_spans(texts, scheme).join(
                    duplicate_counts, [*_DOCUMENT_KEY], "full"
                )
            )
        windows = _match_candidate_windows(
            texts, seeds.filter("size(open) > 0"), scheme
        )
        repeats = seeds.drop("open").join(windows, [*_DOCUMENT_KEY], "left")
        return scope.keep(
            repeats.filter("size(settled) > 0 OR windows IS NOT NULL OR copies > 1")
        )


def _match_anchor_spans(texts: DataFrame, scheme: AnchorScheme) -> DataFrame:
    """Return each document's shared anchor positions, split into `settled` and `open`.

    Anchor hashes are computed twice, since storing them would take as much space as the texts.
    """
    anchors = texts.mapInArrow(
        partial(_hash_spans, partial(_anchors, scheme)),
        "doc_id long, text_hash long, position int, anchor long, reach long",
    )
    shared_anchors = materialize(
        anchors.groupBy("anchor")
        .agg(
            F.count("*").alias("uses"),
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            F.min_by("reach", "doc_id").alias("first_reach"),
            (F.min("reach") < F.max("reach")).alias("varies"),
        )
        .filter("first_id < last_id")
    )
    is_settled = F.expr("doc_id > first_id AND reach = first_reach")
    return (
        join_salted(anchors, shared_anchors, ["anchor"], "uses", "inner")
        .filter(is_settled | F.col("varies"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.collect_set(F.when(is_settled, F.col("position"))).alias("settled"),
            F.collect_set(F.when(~is_settled, F.col("position"))).alias("open"),
        )
    )


def _match_candidate_windows(
    texts: DataFrame, seeds: DataFrame, scheme: AnchorScheme
) -> DataFrame:
    """Return the start positions of the repeated `windows` around each document's open anchors."""
    candidates = materialize(
        join_salted(texts, seeds, _DOCUMENT_KEY, "copies", "inner")
        .select(*_DOCUMENT_KEY, "text", "settled", "open")
        .mapInArrow(
            partial(_hash_spans, partial(_get_candidate_windows, scheme)),
            "doc_id long, text_hash long, position int, high long, low long",
        )
    )
    shared_windows = materialize(
        candidates.groupBy("high", "low")
        .agg(
            F.count("*").alias("uses"),
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
        )
        .filter("first_id < last_id")
    )
    return (
        join_salted(candidates, shared_windows, ["high", "low"], "uses", "inner")
        .filter("doc_id > first_id")
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_set("position").alias("windows"))
    )


def _hash_spans(
    extract_spans: partial, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per span from `extract_spans`: the document key, a position and two hashes."""
    for batch in batches:
        for rows in iter_row_chunks(*batch.columns):
            spans = [
                extract_spans(Words(text), *anchor_lists)
                for _, _, text, *anchor_lists in rows
            ]
            counts = [len(positions) for positions, _, _ in spans]
            keys = np.array([row[:2] for row in rows], np.int64).repeat(counts, axis=0)
            positions, *hashes = map(np.concatenate, zip(*spans))
            yield pa.record_batch(
                [*keys.T, positions.astype(np.int32), *hashes], list("abcde")
            )


def _anchors(scheme: AnchorScheme, words: Words) -> tuple[np.ndarray, ...]:
    positions = scheme.positions(words.count)
    anchor_hashes = words.hashes(positions, positions + scheme.anchor_words)
    return (
        positions,
        anchor_hashes,
        words.hashes(*scheme.reach(positions, words.count), seed=1),
    )


def _get_candidate_windows(
    scheme: AnchorScheme, words: Words, settled: list[int], open_anchors: list[int]
) -> tuple[np.ndarray, ...]:
    """Return positions and hashes of the windows around open anchors, excluding known duplicates.

    Later documents still find their matches, because a window is never settled in the first
    document that contains it.
    """

    def build_start_mask(anchors: list[int]) -> np.ndarray:
        starts, stops = scheme.reach(anchors, words.count)
        return _coverage_mask(starts, stops - (scheme.window - 1), words.count)

    positions = np.flatnonzero(
        build_start_mask(open_anchors) & ~build_start_mask(settled)
    )
    stops = positions + scheme.window
    return (
        positions,
        words.hashes(positions, stops),
        words.hashes(positions, stops, seed=1),
    )


def _trim(
    scheme: AnchorScheme,
    text: bytes | None,
    settled: list[int] | None,
    windows: list[int] | None,
) -> tuple:
    """Remove repeated spans and return a `_TRIM_RESULT_SCHEMA` tuple (null text if unchanged)."""
    text_bytes = np.frombuffer(text or b"", np.uint8)
    in_word = (text_bytes != 0x20) & ((text_bytes < 0x09) | (text_bytes > 0x0D))
    word_starts = _find_true_runs(in_word)[:, 0]
    n_words = len(word_starts)
    if not settled and not windows:
        return None, n_words, 0, []

    window_starts = np.array(windows or [], np.int64)
    is_removed = _coverage_mask(window_starts, window_starts + scheme.window, n_words)
    is_removed |= _coverage_mask(*scheme.reach(settled, n_words), n_words)
    spans = _find_true_runs(is_removed)
    boundaries = [
        0,
        *np.append(word_starts, len(text))[spans].ravel().tolist(),
        len(text),
    ]
    trimmed_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        trimmed_text,
        n_words,
        int(is_removed.sum()),
        list(map(tuple, spans.tolist())),
    )


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of size `length` that is true inside any [start, stop) range."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        stops, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the [start, stop) indices of each run of true values."""
    padded = np.concatenate(([False], mask, [False]))
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)
