"""Tests for the quarantine reasons assigned to staged rows with duplicate keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carbonpanel.models.staging import STG_INDICATORS
from carbonpanel.quality.screening import (
    CONFLICTING,
    QUARANTINE_RULES,
    SUPERSEDED,
    flag_invalid_rows,
)
from carbonpanel.sources.tables import INDICATORS_RAW
from tests.builders import indicator_row
from tests.comparing import collect_sorted_rows

RANGE_CHECK_NAME = "accepted_range:renewable_energy_pct"


@pytest.fixture
def judge(frame):
    def stage_and_flag_rows(rows: list[dict]):
        return flag_invalid_rows(
            STG_INDICATORS.apply(frame(INDICATORS_RAW, rows)),
            *QUARANTINE_RULES[STG_INDICATORS],
        )

    return stage_and_flag_rows


def test_invalid_rows_do_not_supersede_or_conflict_with_valid_rows(judge):
    loads = [("AAA", 30, 1), ("AAA", 101, 1), ("AAA", 102, 2), ("BBB", 103, 1)]
    loads += [("CCC", 10, 1), ("CCC", 11, 2), ("CCC", 12, 2)]
    flagged_df = judge(
        [indicator_row(code, 2000, share, load=load) for code, share, load in loads]
    )
    assert dict(collect_sorted_rows(flagged_df, "renewable_energy_pct", "reason")) == {
        30: None,
        10: SUPERSEDED,
        **dict.fromkeys([11, 12], CONFLICTING),
        **dict.fromkeys([101, 102, 103], RANGE_CHECK_NAME),
    }


def test_hot_key_validation_is_distributed_across_partitions(judge, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.shuffle.partitions", 32)
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1_000)
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    older_rows = [indicator_row("HOT", 2000, n / 200, load=1) for n in range(16_000)]
    flagged_df = judge([*older_rows, indicator_row("HOT", 2000, 90, load=2)])
    partition_counts_df = flagged_df.groupBy("reason", F.spark_partition_id()).count()
    valid, superseded = collect_sorted_rows(
        partition_counts_df.groupBy("reason").agg(F.sum("count"), F.max("count"))
    )
    assert valid == (None, 1, 1)
    assert superseded[:2] == (SUPERSEDED, 16_000)
    assert superseded[2] < 16_000 / 3
