"""Source freshness checks for the raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from carbonpanel.functions.clock import timestamp_literal, to_micros
from carbonpanel.operators.merging import union_all
from carbonpanel.sources.tables import CO2_RAW, INDICATORS_RAW, LOADED_AT

PASS, WARN, ERROR = "pass", "warn", "error"

_MICROS_PER_HOUR = to_micros(timedelta(hours=1))


@dataclass(frozen=True)
class FreshnessLimit:
    """Warning and error thresholds for the age of a source's latest load."""

    warn_after_hours: int
    error_after_hours: int

    def __str__(self) -> str:
        return (
            f"freshness[warn {self.warn_after_hours}h; error {self.error_after_hours}h]"
        )


FRESHNESS_LIMITS = {
    CO2_RAW: FreshnessLimit(24, 48),
    INDICATORS_RAW: FreshnessLimit(365, 730),
}


def check_source_freshness(
    sources: Mapping[str, DataFrame], check_time: datetime
) -> DataFrame:
    """Return each raw table's latest load age and status. An empty table gets the error status."""
    return union_all(
        _check_table_freshness(name, df, check_time) for name, df in sources.items()
    )


def _check_table_freshness(
    table_name: str, df: DataFrame, check_time: datetime
) -> DataFrame:
    limit = FRESHNESS_LIMITS[table_name]
    age_micros = (
        f"(unix_micros({timestamp_literal(check_time)}) - unix_micros(last_loaded_at))"
    )
    return df.selectExpr(f"max({LOADED_AT}) AS last_loaded_at").selectExpr(
        f"'{table_name}' AS source_table",
        "last_loaded_at",
        f"{age_micros} / {_MICROS_PER_HOUR} AS age_hours",
        f"{limit.warn_after_hours} AS warn_after_hours",
        f"{limit.error_after_hours} AS error_after_hours",
        f"""CASE
                WHEN {age_micros} <= {limit.warn_after_hours * _MICROS_PER_HOUR} THEN '{PASS}'
                WHEN {age_micros} <= {limit.error_after_hours * _MICROS_PER_HOUR} THEN '{WARN}'
                ELSE '{ERROR}'
            END AS status""",
    )
