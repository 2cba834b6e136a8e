"""Test that streaming results are independent of batching, arrival order, restarts and replays."""

from __future__ import annotations

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext

from carbonpanel.ingest.landed import register_raw_tables
from carbonpanel.operators.bounded import create_small_df
from carbonpanel.storage.files import Folder
from carbonpanel.storage.relations import CommitMarker
from carbonpanel.storage.scratch import scratch_folder
from carbonpanel.storage.warehouse import LIVE
from carbonpanel.streaming import buckets, ingest, keyed
from carbonpanel.streaming.jobs import STREAMS
from carbonpanel.streaming.queries import stream_csv_ingest
from carbonpanel.streaming.runtime import state_partitions
from tests.builders import (
    as_arrow,
    body,
    co2_row,
    make_csv_line,
    indicator_row,
    make_line_rows,
    polled,
    record,
    make_response,
    revision,
)
from tests.comparing import assert_same_rows, run_reference_query, collect_sorted_rows


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Write one file per batch, restart the stream, and return its result once caught up."""
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def run_stream(name: str, *batches: list[dict]):
        job = STREAMS[name]
        for rows in batches:
            pq.write_table(
                as_arrow(job.feed, rows), input_dir / f"{next(file_ids)}.parquet"
            )
        job.start(warehouse, str(input_dir), files_per_batch=1).awaitTermination()
        return job.result(warehouse)

    return run_stream


def delete_checkpoint_commit(checkpoint_dir: Path, batch_id: int) -> None:
    """Delete a batch's commit log entry to simulate a crash between the write and the commit."""
    (commits_dir,) = checkpoint_dir.rglob("commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


def test_rejected_lines_are_quarantined(warehouse, deliver):
    lines = [make_csv_line("AAA", 2000), "cut,off", make_csv_line("AAA", 1989)]
    assert collect_sorted_rows(
        deliver("csv_ingest", make_line_rows(lines)), "line_id"
    ) == [(1,)]
    assert collect_sorted_rows(ingest.read_rejected_lines(warehouse)) == [
        (2, "co2.csv", "cut,off", "wrong_width")
    ]


def test_malformed_responses_are_quarantined(warehouse, deliver):
    bodies = [body([record("AAA", "2020")]), "<html>", body([]), None]
    responses = [
        make_response(response_id, text) for response_id, text in enumerate(bodies)
    ]
    assert collect_sorted_rows(deliver("page_ingest", responses), "response_id") == [
        (0,)
    ]
    assert collect_sorted_rows(
        ingest.read_malformed_responses(warehouse), "response_id"
    ) == [(1,), (3,)]


def test_late_or_duplicate_record_does_not_overwrite_newer_value(deliver):
    latest_record = polled(1, 300, record("AAA", "2020", 7))
    deliver("indicators_current", [latest_record])
    current_df = deliver(
        "indicators_current", [polled(2, 1, record("AAA", "2020", 3)), latest_record]
    )
    assert collect_sorted_rows(current_df, "value", "record_id", "polls") == [(7, 1, 2)]


def test_late_record_supersedes_published_change(deliver):
    first, late, last = (
        polled(record_id, record_id, record("AAA", "2020", share))
        for record_id, share in enumerate((10, 60, 70))
    )
    columns = ("record_id", "old_value", "new_value")
    assert collect_sorted_rows(deliver("profile_changes", [first, last]), *columns) == [
        (2, 10, 70)
    ]
    assert collect_sorted_rows(deliver("profile_changes", [late]), *columns) == [
        (1, 10, 60)
    ]


def test_fact_is_deleted_when_latest_revision_does_not_qualify(load_raw, deliver):
    load_raw(indicators_raw=[indicator_row("AAA", 2000, 50)])
    facts_df = deliver("revisions_to_fact", [revision(1, 1, co2_row("AAA", 2000))])
    assert collect_sorted_rows(facts_df, "energy_profile") == [("high_renewable",)]
    null_revision = revision(2, 3, co2_row("AAA", 2000, None))
    stale_revision = revision(3, 2, co2_row("AAA", 2000))
    assert deliver("revisions_to_fact", [null_revision], [stale_revision]).isEmpty()


def test_withdrawals_update_top_emitter_and_remove_empty_year(load_raw, deliver):
    load_raw(
        co2_raw=[
            co2_row("AAA", 2000, 1),
            co2_row("BBB", 2000, 2),
            co2_row("AAA", 2001, 3),
        ]
    )
    totals_df = deliver("yearly_totals", [revision(1, 1, co2_row("AAA", 2000, 5))])
    assert collect_sorted_rows(totals_df) == [
        (2000, 2, 1, 7, "AAA", 5),
        (2001, 1, 0, 3, "AAA", 3),
    ]
    withdrawals = [
        revision(year, 2, co2_row("AAA", year), withdrawn=True) for year in (2000, 2001)
    ]
    assert collect_sorted_rows(deliver("yearly_totals", withdrawals)) == [
        (2000, 1, 0, 2, "BBB", 2)
    ]


def test_keyed_table_compaction_preserves_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_PENDING_BATCHES", 2)
    table = keyed.KeyedTable(warehouse, "letters", ["key"])
    changes = [
        ("a", 1, False),
        ("b", 2, False),
        ("a", 0, True),
        ("b", 3, False),
        ("c", 4, False),
    ]
    for batch_id, change in enumerate(changes):
        change_df = create_small_df(
            spark, [change], f"key STRING, value INT, {keyed.DELETED} BOOLEAN"
        )
        table.apply(change_df, CommitMarker("letters", str(batch_id)))
    assert collect_sorted_rows(table.read()) == [("b", 3), ("c", 4)]
    assert len(warehouse.table(LIVE, "letters_changes").folders()) <= 2


@pytest.mark.parametrize(
    "name", ["profile_changes", "revisions_to_fact", "yearly_totals"]
)
def test_single_key_batch_reads_one_bucket_and_cleans_up_scratch(
    spark, warehouse, load_raw, deliver, monkeypatch, name
):
    codes = [f"{n:03}" for n in range(60)]
    load_raw(
        co2_raw=[co2_row(code, 2020) for code in codes],
        indicators_raw=[indicator_row(code, 2020, 30) for code in codes],
    )

    def make_event(event_id: int, code: str) -> dict:
        if name == "profile_changes":
            return polled(event_id, event_id, record(code, "2020", event_id))
        return revision(event_id, event_id, co2_row(code, 2020, event_id))

    deliver(name, [make_event(*indexed_code) for indexed_code in enumerate(codes)])
    scratch_root = Folder(spark, scratch_folder(spark, "probe").path.rpartition("/")[0])
    scratch_before = scratch_root.names()
    original_read = buckets.BucketedTable.read
    folders_read = set()

    def spy_read(table, bucket_ids):
        df = original_read(table, bucket_ids)
        assert len(table.table.folders()) >= 8
        folders_read.update(Path(file).parent.name for file in df.inputFiles())
        return df

    monkeypatch.setattr(buckets.BucketedTable, "read", spy_read)
    deliver(name, [make_event(99, "007")])
    assert len(folders_read) == 1
    assert scratch_root.names() == scratch_before
    assert warehouse.table(LIVE, "latest_renewable_shares").version() <= 1


def test_revised_facts_use_latest_indicator_load(load_raw, deliver):
    for revision_id, (share, expected_profile) in enumerate(
        [(50, "high_renewable"), (20, "transitioning")]
    ):
        load_raw(indicators_raw=[indicator_row("AAA", 2000, share)])
        facts_df = deliver(
            "revisions_to_fact",
            [revision(revision_id, revision_id, co2_row("AAA", 2000))],
        )
        assert collect_sorted_rows(facts_df, "energy_profile") == [(expected_profile,)]


def test_bucket_compaction_merges_small_folders_and_skips_large_folder(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(buckets, "MAX_FOLDERS_PER_BUCKET", 2)
    table = buckets.BucketedTable(warehouse, "numbers", ["key"])
    for batch_id, row_count in enumerate((9_000, 1, 1, 1)):
        for _ in range(2):
            table.append(
                spark.range(row_count).selectExpr("*", "0 AS key"),
                CommitMarker("feed", str(batch_id)),
            )
        large_folder = table.table.folders()[0] if batch_id == 0 else large_folder
    assert (table.table.folders()[0], len(table.table.folders())) == (large_folder, 2)
    assert table.table.read().count() == 9_003


def test_cluster_state_partitions_use_config_or_scale_with_cores(
    spark, setting, monkeypatch
):
    setting("spark.sql.shuffle.partitions", 400)
    monkeypatch.setattr(SparkContext.getOrCreate(), "master", "yarn")
    assert state_partitions(spark) == 400
    spark.conf.unset("spark.sql.shuffle.partitions")
    for cores, expected_partitions in ((2, 200), (640, 640)):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        assert state_partitions(spark) == expected_partitions


@pytest.mark.parametrize(
    "name",
    [
        "hourly_quality",
        "indicators_current",
        "profile_changes",
        "revisions_to_fact",
        "yearly_totals",
    ],
)
def test_stream_runs_on_cluster_with_default_partitions(
    spark, warehouse, land, deliver, setting, monkeypatch, tmp_path, name
):
    tables = {
        "co2_raw": [co2_row("AAA", 2020), co2_row("BBB", 2020)],
        "indicators_raw": [indicator_row("AAA", 2020, 30)],
        "indicator_records": [
            polled(n, n, record("AAA", "2020", 30 * n)) for n in (1, 2)
        ],
        "co2_revisions": [revision(1, 1, co2_row("AAA", 2020, 5))],
    }
    landing_dir = land(**tables)
    register_raw_tables(warehouse, landing_dir, *STREAMS[name].raw_tables)
    monkeypatch.setattr(
        SparkContext, "getCheckpointDir", lambda _: str(tmp_path / "shared")
    )
    setting("spark.sql.shuffle.partitions", 8)
    spark.conf.unset("spark.sql.shuffle.partitions")
    monkeypatch.setattr(SparkContext.getOrCreate(), "master", "yarn")
    result_df = deliver(name, tables[STREAMS[name].feed])
    assert_same_rows(result_df, run_reference_query(f"stream_{name}", landing_dir))
    assert spark.conf.get("spark.sql.shuffle.partitions", None) is None
