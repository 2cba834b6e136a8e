"""Quality rules evaluated as a short-circuit cascade, using only built-in Spark functions.

A document is rejected by the first rule it fails, and the remaining rules are skipped. All rules
are first profiled on a sample, then ordered by rejections per unit of time. The order affects
the cost and the reported rejection reason, but never which documents are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonpanel.llm.columns import (
    WHITESPACE_CHARS,
    let,
    null_to_empty,
    ngram_hashes,
    words,
)
from carbonpanel.operators.lookups import unique_column_name

SAMPLE_ROWS = 2_000
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class Document:
    """The text expressions available to a rule. `document[name]` returns one of the `METRICS`.

    Metrics listed in `known` are read from the precomputed `measured` struct. All others are
    computed on each access.
    """

    text: Column
    words: Column
    known: Sequence[str] = ()
    measured: Column | None = None

    def __getitem__(self, name: str) -> Column:
        return (
            self.measured[name]
            if name in self.known
            else METRICS[name](self).cast("long")
        )

    def count(self, pattern: str) -> Column:
        return F.regexp_count(self.text, F.lit(pattern))

    @property
    def lines(self) -> Column:
        """The non-blank lines of the text."""
        return F.filter(
            F.split(self.text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
        )


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once, given each window's hash."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def keep_duplicates(hashes: Column) -> Column:
            return F.filter(
                sorted_windows,
                lambda _, i: (hashes[i] == F.get(hashes, i - 1))
                | (hashes[i] == F.get(hashes, i + 1)),
            )

        return F.sort_array(let(sorted_windows["hash"], keep_duplicates)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                F.lit(REPEAT_WINDOW), start - F.get(starts, i - 1)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    indexed_windows = F.transform(
        windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
    )
    n_repeat_words = let(
        let(F.sort_array(indexed_windows), find_repeated_starts), count_covered_words
    )
    return F.when(_count_duplicates(windows) > 0, n_repeat_words).otherwise(0)


METRICS: dict[str, Callable[[Document], Column]] = {
    "n_words": lambda doc: F.size(doc.words),
    "word_chars": lambda doc: F.length(F.concat_ws("", doc.words)),
    "n_symbols": lambda doc: doc.count("[#*$%&|<>]"),
    "n_lines": lambda doc: F.size(doc.lines),
    "n_dup_lines": lambda doc: let(doc.lines, _count_duplicates),
    "n_repeat_words": lambda doc: let(
        ngram_hashes(doc.words, REPEAT_WINDOW), _count_words_in_repeats
    ),
    "n_capitals": lambda doc: doc.count(r"\p{Lu}"),
    "n_digits": lambda doc: doc.count("[0-9]"),
    "n_letterless_words": lambda doc: doc.count(
        rf"(?<![^{WHITESPACE_CHARS}])[^\p{{L}}{WHITESPACE_CHARS}]++(?![^{WHITESPACE_CHARS}])"
    ),
}


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that is true for documents to reject."""

    name: str
    rejects: Callable[[Document], Column]


TOO_SHORT = QualityRule("too_short", lambda doc: doc["n_words"] < 50)
REPETITIVE = QualityRule(
    "repetitive", lambda doc: 2 * doc["n_repeat_words"] > doc["n_words"]
)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule("symbols", lambda doc: 10 * doc["n_symbols"] > doc["n_words"]),
    QualityRule(
        "word_length",
        lambda doc: ~F.try_divide(doc["word_chars"], doc["n_words"]).between(3, 10),
    ),
    QualityRule(
        "repeated_lines",
        lambda doc: doc["n_dup_lines"] > F.greatest(0.3 * doc["n_lines"], F.lit(2)),
    ),
    QualityRule("shouting", lambda doc: doc["n_capitals"] > 0.4 * doc["word_chars"]),
    QualityRule("numbers", lambda doc: doc["n_digits"] > 0.3 * doc["word_chars"]),
    QualityRule(
        "letterless_words", lambda doc: doc["n_letterless_words"] > 0.2 * doc["n_words"]
    ),
    QualityRule("placeholder", lambda doc: doc.text.contains("orem ipsum")),
)


@dataclass(frozen=True)
class PlannedRule:
    """A cascade step, with its estimated rejection rate and cost for documents that reach it."""

    rule: QualityRule
    rejected_share: float
    nanos_per_document: float

    @property
    def rejection_per_cost(self) -> float:
        return self.rejected_share / max(self.nanos_per_document, 1.0)


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[PlannedRule]:
    """Order rules by rejection rate per cost, profiled on about `sample_rows` random documents.

    Rules are chosen greedily, based on the documents that pass all earlier rules, so if two rules
    reject the same documents only the cheaper one runs early. Rules that reject nothing are
    ordered by cost. Metrics in `report` are computed for all documents anyway, so they add no cost.
    """
    texts = documents.select("text")
    sample = texts.sample(min(1.0, sample_rows / max(texts.count(), 1)), seed=0)
    trials = _bind_document(
        report, lambda doc: F.array(*(_time_rule(rule.rejects(doc)) for rule in rules))
    )
    # One row per combination of rule results, so the collect is bounded by the sample size.
    outcomes = (
        sample.select(F.explode(F.array(trials)).alias("trials"))
        .groupBy(F.col("trials.rejects").alias("rejects"))
        .agg(
            F.count("*").alias("documents"),
            F.array(
                *(F.sum(F.col("trials.nanos")[i]) for i in range(len(rules)))
            ).alias("nanos"),
        )
        .collect()
    )
    remaining, steps = list(range(len(rules))), []
    while remaining:
        n_documents = max(sum(outcome.documents for outcome in outcomes), 1)
        candidates = {
            i: PlannedRule(
                rules[i],
                sum(outcome.documents for outcome in outcomes if outcome.rejects[i])
                / n_documents,
                sum(outcome.nanos[i] for outcome in outcomes) / n_documents,
            )
            for i in remaining
        }
        best = max(
            remaining,
            key=lambda i: (
                candidates[i].rejection_per_cost,
                -candidates[i].nanos_per_document,
            ),
        )
        remaining.remove(best)
        steps.append(candidates[best])
        outcomes = [outcome for outcome in outcomes if not outcome.rejects[best]]
    return steps


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add `kept`, `rejected_by` and the `report` metrics, computed on full texts without a shuffle.

    `rejected_by` is the first failed rule in the planned order, which may differ between runs.
    A rule that evaluates to null does not reject. Null and empty texts have metrics of 0 and are
    rejected as too short.
    """
    steps = plan_cascade(documents, rules, report, sample_rows)

    def evaluate_document(doc: Document) -> Column:
        metrics = (doc[name].alias(name) for name in report)
        return F.struct(*metrics, _first_failed_rule(steps, doc).alias("rejected_by"))

    # Explode a single-element array so that downstream filters do not re-evaluate the rules.
    result_col = unique_column_name("verdict", documents)
    evaluated = documents.withColumn(
        result_col, F.explode(F.array(_bind_document(report, evaluate_document)))
    )
    fields = {name: F.col(result_col)[name] for name in (*report, "rejected_by")}
    return evaluated.withColumns(
        {**fields, "kept": fields["rejected_by"].isNull()}
    ).drop(result_col)


def _first_failed_rule(steps: Sequence[PlannedRule], doc: Document) -> Column:
    """Return the name of the first failed rule, or null. `coalesce` short-circuits the rest."""
    reasons = (F.when(step.rule.rejects(doc), step.rule.name) for step in steps)
    return F.coalesce(*reasons)


def _bind_document(
    metric_names: Sequence[str], body: Callable[[Document], Column]
) -> Column:
    """Apply `body` to the row's `Document`, computing its words and the named metrics only once."""

    def bind_metrics(doc_words: Column) -> Column:
        doc = Document(null_to_empty("text"), doc_words)
        if not metric_names:
            return body(doc)
        metrics = F.struct(*(doc[name].alias(name) for name in metric_names))
        return let(
            metrics,
            lambda values: body(Document(doc.text, doc_words, metric_names, values)),
        )

    return let(words("text"), bind_metrics)


def _time_rule(predicate: Column) -> Column:
    """Return a rule's result and its evaluation time in nanoseconds, measured on the executor."""
    now = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
    is_rejected = F.coalesce(predicate, F.lit(False)).alias("rejects")
    return let(now, lambda start: F.struct(is_rejected, (now - start).alias("nanos")))
