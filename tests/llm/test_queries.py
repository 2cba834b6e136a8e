"""Tests for the reports and pipeline on landed tables with sample, edge-case and empty data."""

from __future__ import annotations

import os
import zlib
from itertools import pairwise

import duckdb
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

import corpus_pipeline
from carbonpanel import crosscheck
from carbonpanel.llm import queries
from carbonpanel.llm.tables import read_table
from carbonpanel.operators.bounded import create_small_df
from carbonpanel.sources.tables import landed_path
from carbonpanel.storage.files import unique_name
from carbonpanel.storage.scratch import materialize, store_in
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMAS, generate_text

# The toxic term and the password are synthetic test data.
TEXTS = [generate_text(n, 60) + " zorchface" * (n % 4 == 0) for n in range(120)]
TEXTS += [
    TEXTS[1].upper().replace("É", "é").replace("Ñ", "ñ").replace("Ö", "ö"),
    TEXTS[2],
]
TEXTS += [f"{generate_text(500, 20)} password=madeup123", *EDGE_CASE_TEXTS]
DOCUMENTS = [
    (n, text, None, ["a", "b", None][n % 3], None) for n, text in enumerate(TEXTS)
]
LABELS = [(n, None, int(n % 4 == 0)) for n in range(100)]


@pytest.fixture
def land_corpus(spark, tmp_path):
    def write_tables(**tables: list[tuple]) -> str:
        data_dir = str(tmp_path / unique_name("landed"))
        for name, schema in SCHEMAS.items():
            df = create_small_df(spark, tables.get(name, []), schema)
            df.coalesce(1).write.parquet(landed_path(data_dir, name))
        return data_dir

    return write_tables


def test_repeated_passages_match_sql_reference(spark, sample_dir):
    data_dir = sample_dir("0.001")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{landed_path(data_dir, 'documents')}'"
        )
        expected = connection.sql(
            crosscheck.statement("repeated_passages")
        ).to_arrow_table()
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)


def test_detects_toxicity_in_held_out_documents(spark, sample_dir):
    data_dir = sample_dir("0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scored_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    positive_rates = dict(
        collect_sorted_rows(labelled_df.groupBy("toxic").avg("predicted"))
    )
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.85


def test_held_out_labels_do_not_affect_scores(spark, land_corpus):
    flipped_labels = [
        (n, None, toxic ^ (zlib.crc32(b"%d" % n) % 5 == 0)) for n, _, toxic in LABELS
    ]
    before, after = (
        collect_sorted_rows(
            queries.toxicity_scores(
                spark, land_corpus(documents=DOCUMENTS, labels=labels)
            )
        )
        for labels in (LABELS, flipped_labels)
    )
    assert flipped_labels != LABELS
    assert before == after


def test_quality_rules_agree_with_labels(spark, sample_dir):
    data_dir = sample_dir("0.01")
    quality_df = queries.quality_verdicts(spark, data_dir).filter("n_words >= 50")
    labelled_df = quality_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    assert labelled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.98


def test_each_pipeline_stage_applies_its_transformation(spark, land_corpus):
    edge_case_rows = [DOCUMENTS[3], (None, generate_text(600, 30), None, None, None)]
    data_dir = land_corpus(documents=DOCUMENTS + edge_case_rows, labels=LABELS)
    docs_df = landed_df = read_table(spark, data_dir, "documents")
    stage_outputs = {}
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == landed_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        stage_outputs[stage_name] = docs_df.collect()

    def get_doc_ids(stage_name: str) -> list[int]:
        return sorted(
            -1 if row.doc_id is None else row.doc_id
            for row in stage_outputs[stage_name]
        )

    def count_words(stage_name: str, *sources: str | None) -> int:
        return sum(
            len(plain.words(row.text))
            for row in stage_outputs[stage_name]
            if row.source in sources
        )

    non_toxic_ids = [-1, *(n for n in range(len(TEXTS)) if n % 4 or n >= 120)]
    assert get_doc_ids("toxicity") == sorted([3, *non_toxic_ids])
    assert get_doc_ids("near_duplicates") == [
        n for n in non_toxic_ids if n not in (120, 121, 124, 125)
    ]
    assert get_doc_ids("secrets") == get_doc_ids("near_duplicates")
    redacted_texts = {row.text for row in stage_outputs["secrets"]} - {
        row.text for row in stage_outputs["toxicity"]
    }
    assert redacted_texts == {f"{generate_text(500, 20)} password=[REDACTED]"}
    total_words = count_words("secrets", "a", "b", None)
    mixed_word_counts = [count_words("mixing", source) for source in ("a", "b", None)]
    assert mixed_word_counts == pytest.approx(
        [total_words / 6, total_words / 3, total_words / 2], abs=0.5
    )
    stage_outputs["packing"] = [
        piece for piece in stage_outputs["packing"] if piece.piece == 0
    ]
    assert get_doc_ids("packing") == get_doc_ids("mixing")


def test_task_retries_do_not_change_pipeline_output(spark, land_corpus, monkeypatch):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if (TaskContext.get().partitionId(), TaskContext.get().attemptNumber()) == (
            0,
            0,
        ):
            raise OSError("executor lost")

    def flaky_store(directory, df):
        return store_in(
            directory, df.mapInArrow(fail_at_end_of_first_attempt, df.schema)
        )

    data_dir = land_corpus(documents=DOCUMENTS, labels=LABELS)
    baseline_rows = collect_sorted_rows(corpus_pipeline.run(spark, data_dir))
    monkeypatch.setattr("carbonpanel.storage.scratch.store_in", flaky_store)
    assert baseline_rows
    assert collect_sorted_rows(corpus_pipeline.run(spark, data_dir)) == baseline_rows


def test_written_sequences_decode_to_cleaned_texts(spark, land_corpus, tmp_path):
    data_dir = land_corpus(documents=DOCUMENTS[:123], labels=LABELS)
    output_dir = str(tmp_path / "out")
    corpus_pipeline.write_sequences(spark, data_dir, output_dir)
    with pytest.raises(FileExistsError):
        corpus_pipeline.write_sequences(spark, data_dir, output_dir)

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    decoded = [
        (doc_id, tokenizer.decode(row.ids[start : end - 1]))
        for row in spark.read.parquet(output_dir).collect()
        for doc_id, (start, end) in zip(
            row.doc_ids, pairwise([*row.offsets, len(row.ids)])
        )
    ]
    expected_texts = {n: TEXTS[n] for n in range(120) if n % 4}
    expected_texts[122] = TEXTS[122].replace("madeup123", "[REDACTED]")
    assert all(expected_texts[doc_id].startswith(text) for doc_id, text in decoded)
    total_words = sum(len(plain.words(text)) for text in expected_texts.values())
    assert sum(len(plain.words(text)) for _, text in decoded) == pytest.approx(
        total_words, abs=1.5
    )
