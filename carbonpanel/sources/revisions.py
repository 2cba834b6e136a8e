"""The change feed of CO2 rows that the publisher corrected, added or withdrew."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carbonpanel.operators.joining import prepare_for_skew_join
from carbonpanel.operators.merging import keys_not_null_sql, last_row_per_key
from carbonpanel.sources.tables import CO2_KEY

# Sort order for deduplication: the last revision of each ISO code and year takes effect.
REVISION_ORDER = ["released_at", "revision_id"]


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per ISO code and year. Supports batch and streaming input."""
    return last_row_per_key(
        revisions.filter(keys_not_null_sql(CO2_KEY)), CO2_KEY, REVISION_ORDER
    )


def apply_revisions(raw_co2: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Replace all raw CO2 rows of each revised key with its revision, or drop them if withdrawn."""
    unchanged = raw_co2.join(
        prepare_for_skew_join(latest_revisions.select(*CO2_KEY)), CO2_KEY, "left_anti"
    )
    upserts = latest_revisions.filter("NOT withdrawn")
    return unchanged.unionByName(upserts, allowMissingColumns=True).select(
        raw_co2.columns
    )
