"""The feed of individual indicator records, which may be late, duplicated or restated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonpanel.functions.rules import is_iso3, parse_year
from carbonpanel.sources.tables import (
    INDICATOR_COLUMNS,
    INDICATOR_KEY,
    INDICATORS,
    COUNTRY_NAME_INDICATOR,
)

OBSERVATION_KEY = ["indicator_code", *INDICATOR_KEY]

# Sort order for deduplication: the last record of each observation is the current one.
RECORD_ORDER = ["fetched_at", "record_id"]


def usable_records(records: DataFrame) -> DataFrame:
    """Flatten records and keep those with a known indicator, a value, an ISO3 code and a year."""
    return records.selectExpr(
        "record_id",
        "indicator.id AS indicator_code",
        "countryiso3code AS country_code",
        "country.value AS country_name",
        f"{parse_year('date')} AS year",
        "value",
        "fetched_at",
    ).filter(
        f"indicator_code IN {tuple(INDICATOR_COLUMNS)} AND value IS NOT NULL "
        f"AND {is_iso3('country_code')} AND year IS NOT NULL"
    )


def get_current_records(records: DataFrame) -> DataFrame:
    """Return each indicator's latest record per country and year as a struct, or null if none."""
    record_struct = f"struct({', '.join(RECORD_ORDER)}, value, country_name)"
    latest_record_exprs = (
        f"max({record_struct}) FILTER (WHERE indicator_code = '{code}') AS {column}"
        for code, column in INDICATOR_COLUMNS.items()
    )
    return (
        usable_records(records)
        .groupBy(*INDICATOR_KEY)
        .agg(*map(F.expr, latest_record_exprs))
    )


def get_current_values(records: DataFrame) -> DataFrame:
    """Return one wide row per country and year with the latest value of each indicator."""
    fetch_times = ", ".join(f"{column}.fetched_at" for column in INDICATORS)
    return get_current_records(records).selectExpr(
        "country_code",
        f"{COUNTRY_NAME_INDICATOR}.country_name",
        "year",
        *(f"{column}.value AS {column}" for column in INDICATORS),
        f"greatest({fetch_times}) AS last_fetched_at",
    )
