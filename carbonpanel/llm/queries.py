"""Report queries that run each corpus operator on a full landed table with production settings.

Reports contain counts and digests instead of texts, so that runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonpanel.llm import fingerprints, quality
from carbonpanel.llm.chat import DEFAULT_TEMPLATE, format_chats
from carbonpanel.llm.chat_layouts import records_from_rows
from carbonpanel.llm.columns import word_count, words
from carbonpanel.llm.mixing import (
    ALLOCATION_COLUMNS,
    allocate_tokens,
    assign_cyclic_weights,
)
from carbonpanel.llm.packing import pack_documents
from carbonpanel.llm.simhash import group_near_duplicates
from carbonpanel.llm.substrings import remove_repeated_passages
from carbonpanel.llm.tables import read_documents, read_table
from carbonpanel.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from carbonpanel.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls, strip_html_tags
from carbonpanel.storage.scratch import materialize

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word allocation in a mix with source weights 1, 2, 3, 1, ..."""
    documents = read_documents(spark, data_dir)
    doc_sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    allocations = allocate_tokens(
        doc_sizes, assign_cyclic_weights(doc_sizes), size=F.col("size")
    )
    return allocations.select("doc_id", *ALLOCATION_COLUMNS, "source")


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format turn rows as chats, parse them back, and hash the turns and the loss-span text."""
    text = F.col("text")
    parts = format_chats(records_from_rows(conversations)).select(
        "conv_id",
        F.struct(
            "part",
            DEFAULT_TEMPLATE.read_turns(text).alias("turns"),
            DEFAULT_TEMPLATE.read_loss(text, F.col("loss_spans")).alias("loss"),
        ).alias("read"),
        F.length(text).alias("chars"),
    )
    # Reassemble each conversation first, because per-part SHA-256 digests cannot be combined.
    reassembled = parts.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("read")).alias("read"),
        F.sum("chars").alias("formatted_chars"),
    )
    turns = F.flatten("read.turns")
    loss_text = F.array_join("read.loss", "")
    lines = F.transform(
        turns, lambda turn: F.format_string("%s\n%s\n", turn["role"], turn["text"])
    )
    return reassembled.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report word counts and a digest after removing 50-word spans found in earlier documents."""
    trimmed = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    text_digest = F.sha2(F.concat_ws(" ", words("text")), 256).alias("kept_sha256")
    return trimmed.select("doc_id", "n_words", "n_removed", text_digest)


def fingerprint_comparison(versions: DataFrame) -> DataFrame:
    """Compare the fingerprint of each `text` with those of `edited_text` and `next_text`.

    `shared_with_next` lists the shared passages inferred from the anchor positions.
    """
    syncmers = fingerprints.DEFAULT_SYNCMER_CONFIG
    fingerprinted = fingerprints.fingerprint_documents(versions, syncmers).withColumns(
        {
            "edited": syncmers.fingerprint("edited_text"),
            "next": syncmers.fingerprint("next_text"),
        }
    )
    original_fp = F.col("fingerprint")
    edited_fp = F.col("edited")
    next_fp = F.col("next")
    return fingerprinted.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"),
        fingerprints.digest(original_fp).alias("fingerprint"),
        fingerprints.digest(edited_fp).alias("edited_fingerprint"),
        fingerprints.jaccard_similarity(original_fp, edited_fp).alias("near_edited"),
        fingerprints.jaccard_similarity(original_fp, next_fp).alias("near_next"),
        F.size(original_fp).alias("n_anchors"),
        F.to_json(syncmers.shared_passages(original_fp, next_fp)).alias(
            "shared_with_next"
        ),
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out to evaluate the classifier."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the landed labels, excluding the held-out set."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return train_toxicity(documents, labels.filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and whether its label was held out."""
    documents = read_documents(spark, data_dir)
    scored = score_toxicity(documents, toxicity_model(documents, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed, using word frequencies from the page texts."""
    pages = read_table(spark, data_dir, "pages")
    corpus = pages.select(strip_html_tags("html").alias("text"))
    evaluated = filter_urls(pages.select("page_id", "url"), corpus, URL_RULES)
    return evaluated.select("page_id", "host", "path", "rule", "verdict", "block_score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic metrics, whether it is too short or repetitive, and `kept`."""
    evaluated = quality.evaluate_quality(
        read_documents(spark, data_dir), report=QUALITY_METRICS
    )
    base_failed = quality.TOO_SHORT.rejects(evaluated) | quality.REPETITIVE.rejects(
        evaluated
    )
    return evaluated.select(
        "doc_id", *QUALITY_METRICS, base_failed.alias("base_failed"), "kept"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_documents(spark, data_dir))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece after packing into 2,048-token sequences."""
    return pack_documents(read_documents(spark, data_dir), with_ids=False)
