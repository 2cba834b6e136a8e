"""URL filtering: explicit rules first, then a naive Bayes classifier over the words in a URL.

Host names concatenate words, as in "bestonlinecasino". The Viterbi algorithm segments each
distinct name into its most likely words under a unigram model of the corpus. Multinomial naive
Bayes then scores the host and path words. Both vocabularies stay in DataFrames, at any size.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonpanel.llm.columns import null_to_empty
from carbonpanel.llm.tasks import make_row_udf
from carbonpanel.operators.lookups import join_salted, unique_column_name
from carbonpanel.storage.scratch import ScratchScope, materialize

ALLOW, BLOCK = "allow", "block"

# Keywords that flag a host as gambling, pornography, pill sales, spam, tracking or piracy.
SEED_WORDS = (
    *("bets", "betting", "casino", "gambling", "jackpot", "poker", "roulette", "slots"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "steroids", "viagra"),
    *("clickbait", "phishing", "spam"),
    *("ads", "adserver", "popunder"),
    *("keygen", "torrent", "warez"),
)

# A name is a run of letters. Runs longer than the DNS label limit are split into multiple names.
_NAME_PATTERN = r"\p{L}{1,63}"
MAX_WORD_LETTERS = 24
SEED_FREQUENCY = 1e-5


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Log-odds of blocking: a `prior` plus `weights` (word, weight) added per word occurrence."""

    weights: DataFrame
    prior: float


def filter_urls(
    pages: DataFrame,
    corpus: DataFrame,
    rules: Sequence[UrlRule] = (),
    examples: DataFrame | None = None,
    seeds: Sequence[str] = SEED_WORDS,
) -> DataFrame:
    """Classify each `url`, adding `host`, `path`, the matching `rule`, `block_score` and `verdict`.

    The longest matching rule takes precedence, with ties broken by rule order. If none matches, a
    URL is blocked when its score, a probability, exceeds 0.5. Word frequencies come from the `text`
    column of `corpus`. The classifier is trained on `examples` (url, blocked) if given. Otherwise
    it is trained on `pages`, labelling a page as blocked if its host contains a word from `seeds`.

    Null URLs and URLs without "://" get an empty host and path. URLs without letters score 0, as
    do all URLs if no example is blocked.
    """
    all_urls = pages.select("url")
    if examples is not None:
        all_urls = all_urls.unionByName(examples.select("url"))
    key_col = unique_column_name("address", pages)
    count_col = unique_column_name("uses", pages)
    with ScratchScope() as scope:
        words = tokenize_urls(all_urls, compute_word_frequencies(corpus, seeds))
        labels = (
            _derive_seed_labels(words, seeds)
            if examples is None
            else _aggregate_example_labels(examples)
        )
        scores = _score_urls(words, fit_url_model(words, labels))
        scores = scope.keep(
            scores.withColumnsRenamed({"address": key_col, "pages": count_col})
        )

    parsed_df = with_host_and_path(pages).withColumn(key_col, _address())
    scored_df = join_salted(parsed_df, scores, [key_col], count_col).drop(key_col)
    rule = _matching_rule(rules)
    score = F.coalesce("block_score", F.lit(0.0))
    verdict = F.coalesce(rule["verdict"], F.when(score > 0.5, BLOCK).otherwise(ALLOW))
    return scored_df.withColumns(
        {"rule": rule["name"], "block_score": score, "verdict": verdict}
    )


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add `host` (ASCII-lowercased) and `path` columns, parsed after the first "://" in `url`."""
    host, path = (
        F.regexp_extract(null_to_empty("url"), "://([^/?#]*)([^?#]*)", i)
        for i in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": host, "path": path})


def strip_html_tags(html: Column | str) -> Column:
    """Replace HTML tags with spaces. Approximate, but sufficient for word counts."""
    return F.regexp_replace(html, "<[^<>]*+>", " ")


def compute_word_frequencies(
    corpus: DataFrame, seeds: Sequence[str] = SEED_WORDS
) -> DataFrame:
    """Return the `count` of each `word` in the corpus, plus a small pseudocount for seed words."""
    raw_word = F.explode(F.split(F.col("text"), r"\P{L}+")).alias("written")
    counts = materialize(
        corpus.select(raw_word)
        .filter(F.length("written").between(1, MAX_WORD_LETTERS))
        .groupBy("written")
        .count()
    )
    pseudocount = math.ceil(
        SEED_FREQUENCY * (counts.agg(F.sum("count")).first()[0] or 1)
    )
    seed_counts = corpus.sparkSession.range(1).select(
        F.explode(F.lit(list(seeds)).cast("array<string>")), F.lit(pseudocount)
    )
    grouped = counts.union(seed_counts).groupBy(F.lower("written").alias("word"))
    return materialize(grouped.agg(F.sum("count").alias("count")))


def segment(name: str, counts: Mapping[str, int], total: int) -> list[str]:
    """Return a name's most likely segmentation. Unknown words get 10x less likely per letter."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        candidates = []
        for start in range(end):
            count = counts.get(name[start:end]) or 10.0 ** (start - end)
            candidates.append((best[start][0] + math.log(total / count), start))
        best.append(min(candidates))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def segment_names(names: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Segment each distinct `name` into `words`, joining only the counts of its own substrings."""
    substrings = F.expr(
        f"""array_distinct(flatten(transform(sequence(1, length(name)), start -> transform(
                sequence(1, least({MAX_WORD_LETTERS}, length(name) - start + 1)),
                letters -> substring(name, start, letters)))))"""
    )
    candidates = names.select("name", F.explode(substrings).alias("word"))
    candidate_counts = candidates.groupBy("word").agg(F.count("*").alias("uses"))
    known_words = materialize(candidate_counts.join(frequencies, "word"))
    substring_counts = (
        join_salted(candidates, known_words, ["word"], "uses", "inner")
        .groupBy("name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("word", "count"))).alias(
                "counts"
            )
        )
    )
    total = frequencies.agg(F.sum("count")).first()[0] or 1
    segment_udf = make_row_udf(
        lambda name, counts: segment(name, dict(counts or ()), total), "array<string>"
    )
    names_with_counts = names.join(substring_counts, "name", "left")
    return names_with_counts.withColumn("words", segment_udf("name", "counts")).drop(
        "counts"
    )


def tokenize_urls(urls: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return one row (address, pages, in_host, word) per word of each distinct host and path."""

    def extract_names(component: str) -> Column:
        return F.transform(
            F.regexp_extract_all(F.lower(component), F.lit(_NAME_PATTERN), 0),
            lambda name: F.struct(
                name.alias("name"), F.lit(component == "host").alias("in_host")
            ),
        )

    with ScratchScope() as scope:
        distinct_urls = (
            with_host_and_path(urls)
            .groupBy("host", "path")
            .agg(F.count("*").alias("pages"))
        )
        all_names = F.inline(F.concat(extract_names("host"), extract_names("path")))
        # Compute the key before exploding the names, or it would be rehashed for each one.
        keyed_urls = distinct_urls.withColumn("address", _address())
        names = materialize(keyed_urls.select("address", "pages", all_names))
        name_counts = materialize(names.groupBy("name").agg(F.count("*").alias("uses")))
        segmented_names = materialize(segment_names(name_counts, frequencies))
        return scope.keep(
            join_salted(names, segmented_names, ["name"], "uses").select(
                "address", "pages", "in_host", F.explode("words").alias("word")
            )
        )


def fit_url_model(words: DataFrame, labels: DataFrame) -> UrlModel:
    """Fit a multinomial naive Bayes model on `labels` (address, blocked).

    Each class is smoothed with pseudocounts that sum to the vocabulary size and follow the pooled
    word distribution. Add-one smoothing would bias every rare word towards the minority class.
    """
    labels = materialize(labels)
    class_count_exprs = [
        F.count_if("blocked").alias("bad"),
        F.count_if(~F.col("blocked")).alias("good"),
    ]
    counts = materialize(
        words.join(labels, "address").groupBy("word").agg(*class_count_exprs)
    )
    vocab_size, n_bad, n_good = (
        counts.agg(F.count("*"), F.sum("bad"), F.sum("good")).fillna(0).first()
    )
    pseudocount = (F.col("bad") + F.col("good")) * (vocab_size / max(n_bad + n_good, 1))
    p_given_bad = (F.col("bad") + pseudocount) / (n_bad + vocab_size)
    p_given_good = (F.col("good") + pseudocount) / (n_good + vocab_size)
    weight = F.log(p_given_bad / p_given_good)
    n_blocked_urls, n_allowed_urls = labels.agg(*class_count_exprs).first()
    prior = (
        math.log((n_blocked_urls + 1) / (n_allowed_urls + 1))
        if n_blocked_urls
        else -math.inf
    )
    return UrlModel(counts.select("word", weight.alias("weight")), prior)


def _score_urls(words: DataFrame, model: UrlModel) -> DataFrame:
    """Return the `pages` count and `block_score` per address. Unseen words have zero weight."""
    word_counts = words.groupBy("word").agg(F.count("*").alias("uses"))
    weighted_words = join_salted(
        words, materialize(word_counts.join(model.weights, "word")), ["word"], "uses"
    )
    log_odds = F.coalesce(F.sum("weight"), F.lit(0.0)) + model.prior
    probability = 1 / (1 + F.exp(-log_odds))
    return weighted_words.groupBy("address", "pages").agg(
        probability.alias("block_score")
    )


def _derive_seed_labels(words: DataFrame, seeds: Sequence[str]) -> DataFrame:
    is_seed_in_host = F.col("in_host") & F.col("word").isin(*seeds)
    return words.groupBy("address").agg(F.max(is_seed_in_host).alias("blocked"))


def _aggregate_example_labels(examples: DataFrame) -> DataFrame:
    """Return one label per address, ignoring null labels and resolving conflicts as blocked."""
    parsed_df = with_host_and_path(examples.filter("blocked IS NOT NULL"))
    return parsed_df.groupBy(_address().alias("address")).agg(
        F.max("blocked").alias("blocked")
    )


def _address() -> Column:
    """Hash host and path into a compact join key, to avoid repeating a long URL for every word."""
    return F.md5(F.concat("host", "path"))


def _matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null if none matches."""
    host, path = F.col("host"), F.col("path")
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
