"""Streaming queries over the feed of individual indicator records.

These streams have no watermark: late records are always processed, so state is never evicted.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carbonpanel.functions.clock import utc_floor
from carbonpanel.functions.rules import energy_profile, is_iso3, parse_year
from carbonpanel.models.staging import STG_INDICATORS
from carbonpanel.operators.bounded import broadcast_if_small
from carbonpanel.operators.merging import last_row_per_key
from carbonpanel.operators.sequence import with_neighbours
from carbonpanel.operators.slicing import plan_slicing
from carbonpanel.sources.records import OBSERVATION_KEY, RECORD_ORDER, usable_records
from carbonpanel.sources.tables import INDICATOR_CODES, INDICATOR_KEY
from carbonpanel.storage.relations import CommitMarker
from carbonpanel.storage.scratch import materialize
from carbonpanel.storage.warehouse import Warehouse
from carbonpanel.streaming.buckets import BucketedTable
from carbonpanel.streaming.keyed import DELETED, KeyedTable
from carbonpanel.streaming.runtime import update_stream

CURRENT_VALUES = "indicators_current"
HOURLY_QUALITY = "hourly_quality"
PROFILE_CHANGES = "profile_changes"
RENEWABLE_RECORDS = "renewable_records"


def keep_current_values(
    warehouse: Warehouse, records: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert each observation's latest value and poll count into CURRENT_VALUES."""
    deduped_df = (
        usable_records(records).drop("country_name").dropDuplicates(["record_id"])
    )
    latest_df = last_row_per_key(
        deduped_df, OBSERVATION_KEY, RECORD_ORDER, "count(1) AS polls"
    ).selectExpr(*OBSERVATION_KEY, "value", *RECORD_ORDER, "polls")
    table = KeyedTable(warehouse, CURRENT_VALUES, OBSERVATION_KEY)
    return update_stream(warehouse, CURRENT_VALUES, latest_df, table.apply, interval)


def watch_quality(
    warehouse: Warehouse, records: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert data quality failure counts per indicator and fetch hour into HOURLY_QUALITY."""
    out_of_range = " OR ".join(
        f"indicator.id = '{INDICATOR_CODES[check.column]}' "
        f"AND value NOT BETWEEN {check.low} AND {check.high}"
        for check in STG_INDICATORS.ranges
    )
    failure_conditions = {
        "null_values": "value IS NULL",
        "bad_keys": f"{is_iso3('countryiso3code')} IS NOT TRUE OR {parse_year('date')} IS NULL",
        "out_of_range": out_of_range,
    }
    group_keys = ["hour_start", "indicator_code"]
    counts_df = (
        records.selectExpr(
            "record_id",
            f"{utc_floor('fetched_at', timedelta(hours=1))} AS hour_start",
            "coalesce(indicator.id, 'unknown') AS indicator_code",
            *(
                f"{condition} AS {metric}"
                for metric, condition in failure_conditions.items()
            ),
        )
        .dropDuplicates(["record_id"])
        .groupBy(group_keys)
        .agg(
            F.expr("count(1) AS records"),
            *(
                F.expr(f"count_if({metric}) AS {metric}")
                for metric in failure_conditions
            ),
        )
    )
    table = KeyedTable(warehouse, HOURLY_QUALITY, group_keys)
    return update_stream(warehouse, HOURLY_QUALITY, counts_df, table.apply, interval)


def report_profile_changes(
    warehouse: Warehouse, records: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Write restatements that change a country-year's energy profile to PROFILE_CHANGES.

    A late record can sort between two existing records and alter or invalidate its successor's
    change, so the full history is retained. It is stored in a table rather than in keyed state,
    where a hot key would have to fit in one task. Each batch reads only the buckets for its keys
    and rewrites only its own records and their successors.
    """
    history_table = BucketedTable(warehouse, RENEWABLE_RECORDS, INDICATOR_KEY)
    changes_table = KeyedTable(warehouse, PROFILE_CHANGES, ["record_id"])
    shares_df = (
        usable_records(records)
        .filter(f"indicator_code = '{INDICATOR_CODES['renewable_energy_pct']}'")
        .selectExpr(*INDICATOR_KEY, *RECORD_ORDER, "value")
    )

    def write_batch(batch_df: DataFrame, mark: CommitMarker) -> None:
        incoming_df = materialize(
            batch_df.selectExpr("*", f"{mark.token}L AS batch"), warehouse.spark
        )
        history_table.append(incoming_df, mark)
        batch_keys_df = broadcast_if_small(incoming_df.select(INDICATOR_KEY).distinct())
        affected_df = (
            history_table.read(history_table.touched_by(batch_keys_df))
            .join(batch_keys_df, INDICATOR_KEY, "left_semi")
            .groupBy(shares_df.columns)
            .agg(F.expr(f"min(batch) = {mark.token} AS is_new"))
        )
        changes_table.apply(_changes_to_publish(materialize(affected_df)), mark)

    return update_stream(warehouse, PROFILE_CHANGES, shares_df, write_batch, interval)


def _changes_to_publish(records: DataFrame) -> DataFrame:
    """Return new records that change the profile and existing records with a new predecessor."""
    slicing_plan = plan_slicing(records, INDICATOR_KEY, RECORD_ORDER)
    return (
        with_neighbours(records, slicing_plan, ["value", "is_new"])
        .selectExpr(
            "*",
            f"{energy_profile('previous.value')} AS old_profile",
            f"{energy_profile('value')} AS new_profile",
        )
        .filter(
            "previous IS NOT NULL AND IF(is_new, old_profile != new_profile, previous.is_new)"
        )
        .selectExpr(
            "record_id",
            *INDICATOR_KEY,
            "fetched_at AS changed_at",
            "old_profile",
            "new_profile",
            "previous.value AS old_value",
            "value AS new_value",
            f"old_profile = new_profile AS {DELETED}",
        )
    )
