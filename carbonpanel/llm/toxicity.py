"""A toxicity classifier: logistic regression on character n-grams with naive Bayes scaling.

Each text is represented as a set of hashed n-grams. A feature's value is its log-count ratio
between toxic and clean labelled texts, so regularization shrinks weak n-grams far more than
informative ones (Wang and Manning, "Baselines and Bigrams", 2012). Character n-grams need no
tokenizer and generalize to unseen word forms. They never cross word boundaries: with few labels,
cross-word n-grams mostly overfit to words that happen to appear next to an insult.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonpanel.llm.logistic import fit_logistic, sigmoid
from carbonpanel.llm.tasks import make_row_udf, iter_row_chunks
from carbonpanel.operators.bounded import broadcast_if_small
from carbonpanel.storage.scratch import ScratchScope, materialize

SHORTEST_NGRAM, LONGEST_NGRAM = 3, 8
HASH_BITS = 22
CHARS_AT_ONCE = 2**18
SPACE = ord(" ")
# Punctuation that ends a word. Symbols such as * $ @ are excluded, as they often replace letters.
WORD_DELIMITERS = '.,;:!?"()[]{}<>/'
_BYTE_TRANSLATION_TABLE = bytes(
    SPACE if code < SPACE or chr(code) in WORD_DELIMITERS else code
    for code in range(256)
)

MAX_FIT_ROWS = 20_000
MAX_BROADCAST_LABELS = 1_000_000
# Minimum likelihood-ratio statistic for selecting an n-gram as a feature. About one n-gram in a
# thousand reaches it by chance.
MIN_EVIDENCE = 11.0
PENALTY = 10.0
THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-gram `buckets` in ascending order, with their log-count ratios and weights."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null text is treated as empty."""
        extractor = _FeatureExtractor(self.buckets)
        coefficients = self.ratios * self.weights
        intercept = self.intercept

        def predict_probability(text: str | None) -> float:
            return float(
                sigmoid(intercept + coefficients[extractor.present(text)].sum())
            )

        return make_row_udf(predict_probability, "double")(text)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_fit_rows: int = MAX_FIT_ROWS,
    penalty: float = PENALTY,
) -> ToxicityModel:
    """Train a classifier on the documents that have `labels` (doc_id, toxic 0 or 1).

    Texts are deduplicated first. Ratios are computed over all distinct texts and every significant
    n-gram is kept, so model size is bounded by the number of buckets. Weights are fitted on a
    sample of at most `max_fit_rows` texts, half per class, collected to the driver at four bytes
    per active feature per text. Each class is weighted by the square root of its size, so a rare
    toxic class is neither ignored nor overpredicted.

    Null IDs and null labels are ignored, and a text with conflicting labels is treated as toxic.
    If either class is empty or no n-gram is significant, every text gets the same score: roughly
    the fraction of toxic labels, or below 0.5 if there are no labels.
    """
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    )
    with ScratchScope():
        doc_labels = broadcast_if_small(doc_labels, MAX_BROADCAST_LABELS)
        examples = materialize(
            documents.select("doc_id", "text")
            .join(doc_labels, "doc_id")
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
            .withColumn("draw", F.xxhash64("text"))
        )
        class_counts = {False: 0, True: 0} | dict(
            examples.groupBy("toxic").count().collect()
        )
        if not all(class_counts.values()):
            prior = float(
                np.log((class_counts[True] + 0.5) / (class_counts[False] + 1))
            )
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), np.zeros(0), prior)

        buckets, ratios = _compute_log_count_ratios(examples, class_counts)
        clean, toxic = (
            _sample_class_features(
                examples,
                label,
                class_counts[label],
                max_fit_rows // 2,
                _FeatureExtractor(buckets),
            )
            for label in (False, True)
        )
    is_toxic = np.repeat([False, True], [len(clean), len(toxic)])
    sample_weights = np.where(
        is_toxic,
        class_counts[True] ** 0.5 / len(toxic),
        class_counts[False] ** 0.5 / len(clean),
    )
    weights, intercept = fit_logistic(
        clean + toxic, ratios, is_toxic, sample_weights / sample_weights.mean(), penalty
    )
    return ToxicityModel(buckets, ratios, weights, intercept)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` and `predicted` columns. `predicted` is 1 if score >= `threshold`, else 0."""
    scored_df = documents.withColumn("score", model.score("text"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below `threshold`, with their columns unchanged."""
    return documents.filter(model.score("text") < threshold)


def iter_ngram_buckets(text: str | None) -> Iterator[np.ndarray]:
    """Yield the n-gram hash buckets for each word of the lowercased text, one chunk at a time.

    Words are padded with a space on each side. Whitespace, control characters and
    `WORD_DELIMITERS` are treated as spaces.
    """
    normalized = (
        f" {text or ''} ".lower().encode().translate(_BYTE_TRANSLATION_TABLE).decode()
    )
    code_points = np.frombuffer(normalized.encode("utf-32-le"), np.uint32)
    for start in range(0, len(code_points), CHARS_AT_ONCE):
        chunk = code_points[start : start + CHARS_AT_ONCE + LONGEST_NGRAM - 1]
        is_word_char = chunk != SPACE
        rolling_hash = chunk
        is_within_word = is_word_char[1:]
        hashes = []
        for size in range(2, LONGEST_NGRAM + 1):
            rolling_hash = rolling_hash[:-1] * np.uint32(0x01000193) + chunk[size - 1 :]
            if size > 2:
                is_within_word = is_within_word[:-1] & is_word_char[size - 2 : -1]
            if size >= SHORTEST_NGRAM:
                hashes.append(rolling_hash.compress(is_within_word))
        yield (np.concatenate(hashes) * np.uint32(0x9E3779B1)) >> np.uint32(
            32 - HASH_BITS
        )


class _FeatureExtractor:
    """Extracts the selected n-gram features. The bucket mask is built lazily inside the task."""

    def __init__(self, buckets: np.ndarray):
        self.buckets = buckets
        self._is_chosen: np.ndarray | None = None

    def present(self, text: str | None) -> np.ndarray:
        """Return the sorted indices into `buckets` of the selected n-grams found in the text."""
        if self._is_chosen is None:
            self._is_chosen = np.zeros(2**HASH_BITS, bool)
            self._is_chosen[self.buckets] = True
        seen = np.zeros(0, np.uint32)
        for chunk in iter_ngram_buckets(text):
            seen = np.sort(np.concatenate((seen, chunk[self._is_chosen.take(chunk)])))
            seen = np.concatenate((seen[:1], seen[1:][seen[1:] != seen[:-1]]))
        return np.searchsorted(self.buckets, seen)


def _compute_log_count_ratios(
    examples: DataFrame, class_counts: dict[bool, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the significant buckets and their toxic-to-clean log-count ratios."""
    counts = (
        examples.select("text", "toxic")
        .mapInArrow(_count_document_frequencies, "bucket int, clean int, toxic int")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    clean, toxic = F.col("clean"), F.col("toxic")
    n_clean = class_counts[False]
    n_toxic = class_counts[True]
    g_statistic = 2 * (
        _log_likelihood(clean, n_clean)
        + _log_likelihood(toxic, n_toxic)
        - _log_likelihood(clean + toxic, n_clean + n_toxic)
    )
    ratio = F.log((toxic + 1) / (n_toxic + 2)) - F.log((clean + 1) / (n_clean + 2))
    selected = (
        counts.filter(g_statistic >= MIN_EVIDENCE)
        .select("bucket", ratio.alias("ratio"))
        .toArrow()
        .sort_by("bucket")
    )
    return selected["bucket"].to_numpy().astype(np.uint32), selected["ratio"].to_numpy()


def _log_likelihood(successes: Column, trials: int) -> Column:
    """Return the log-likelihood of `successes` in `trials` at the maximum-likelihood rate."""
    return sum(
        F.when(n > 0, n * F.log(n / trials)).otherwise(0.0)
        for n in (successes, trials - successes)
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic texts that contain each bucket within one partition."""
    counts = np.zeros((2, 2**HASH_BITS), np.int32)
    for batch in batches:
        for rows in iter_row_chunks(*batch.columns):
            for text, is_toxic in rows:
                chunks = iter_ngram_buckets(text)
                buckets = next(chunks)
                for chunk in chunks:
                    buckets = np.union1d(buckets, chunk)
                # NumPy fancy indexing increments each index once, even if it is repeated.
                counts[int(is_toxic)][buckets] += 1
    nonzero_buckets = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
    yield pa.record_batch(
        [nonzero_buckets, *counts[:, nonzero_buckets]], ["bucket", "clean", "toxic"]
    )


def _sample_class_features(
    examples: DataFrame,
    label: bool,
    class_count: int,
    sample_size: int,
    extractor: _FeatureExtractor,
) -> list[np.ndarray]:
    """Collect feature indices for a class's `sample_size` distinct texts with the lowest hashes."""
    class_df = examples.filter(F.col("toxic") == label)
    if class_count > sample_size:
        lowest_hashes = class_df.select("draw").orderBy("draw").limit(sample_size)
        class_df = class_df.filter(
            F.col("draw") <= lowest_hashes.agg(F.max("draw")).first()[0]
        )
    feature_indices_udf = make_row_udf(
        lambda text: extractor.present(text).astype(np.int32).tobytes(), "binary"
    )
    sample = class_df.select(
        "draw", feature_indices_udf("text").alias("places")
    ).toArrow()
    order = np.argsort(sample["draw"].to_numpy()).tolist()
    return [np.frombuffer(sample["places"][i].as_buffer(), np.int32) for i in order]
