"""Time expressions that are independent of the session and system time zones."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(timestamp: datetime) -> str:
    """Return SQL for a timestamp literal. `timestamp` must be timezone-aware."""
    return f"timestamp_micros({to_micros(timestamp - _EPOCH)}L)"


def utc_floor(timestamp: str, unit: timedelta) -> str:
    """Return SQL that truncates a timestamp to the UTC hour, day or other fixed interval."""
    epoch_micros = f"unix_micros({timestamp})"
    return (
        f"timestamp_micros({epoch_micros} - pmod({epoch_micros}, {to_micros(unit)}L))"
    )


def make_run_id(run_time: datetime) -> str:
    """Return a path-safe run ID that sorts chronologically."""
    return run_time.astimezone(UTC).strftime("%Y%m%dT%H%M%S.%fZ")
