"""Load paginated responses from the indicator API into the raw indicator table."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonpanel.functions.clock import timestamp_literal, make_run_id
from carbonpanel.functions.rules import FIRST_YEAR, is_iso3
from carbonpanel.ingest import watermark
from carbonpanel.operators.bounded import create_small_df
from carbonpanel.operators.joining import prepare_for_skew_join
from carbonpanel.operators.widening import pivot_wide
from carbonpanel.sources.pages import extract_paginated_records
from carbonpanel.sources.tables import (
    INDICATOR_COLUMNS,
    INDICATOR_KEY,
    INDICATORS,
    INDICATORS_RAW,
    LOADED_AT,
    COUNTRY_NAME_INDICATOR,
    SCHEMAS,
)
from carbonpanel.storage.relations import CommitMarker, Table, sql_string
from carbonpanel.storage.warehouse import RAW, Warehouse

log = logging.getLogger(__name__)

BACKFILL = "backfill"


@dataclass(frozen=True)
class LoadReport:
    mode: str
    rows_loaded: int
    table_rows: int


def read_stored_indicators(warehouse: Warehouse) -> DataFrame:
    """Read the raw table, or return an empty DataFrame if it is missing. Read errors propagate."""
    table = warehouse.table(RAW, INDICATORS_RAW)
    if table.exists():
        return table.read()
    return create_small_df(warehouse.spark, [], SCHEMAS[INDICATORS_RAW])


def get_indicator_columns(table: Table) -> dict[str, str]:
    """Map indicator codes to column names for the five default and any onboarded indicators."""
    extra_columns = set(table.read().columns if table.exists() else ()) - {
        *INDICATOR_KEY,
        *INDICATORS,
    }
    columns_by_code = {
        table.token_of(added_indicator_writer_id(column)): column
        for column in sorted(extra_columns)
    }
    return INDICATOR_COLUMNS | {
        code: column for code, column in columns_by_code.items() if code
    }


def added_indicator_writer_id(column: str) -> str:
    """Return the writer ID of the commit marker holding an onboarded column's indicator code."""
    return f"indicator {column}"


def indicator_records(
    responses: DataFrame, year_range: tuple[int, int], indicator_codes: Iterable[str]
) -> DataFrame:
    """Extract records for the given indicators and years with a three-character country code."""
    return extract_paginated_records(
        responses,
        f"year BETWEEN {year_range[0]} AND {year_range[1]} AND {is_iso3('country_code')} "
        f"AND indicator_code IN ({', '.join(map(sql_string, indicator_codes))})",
    )


def build_indicator_batch(
    responses: DataFrame,
    year_range: tuple[int, int],
    run_time: datetime,
    columns_by_code: Mapping[str, str] = INDICATOR_COLUMNS,
) -> DataFrame:
    """Pivot records in a year range to one row per country and year, unless they are duplicated."""
    records = indicator_records(responses, year_range, columns_by_code)
    value_exprs = dict.fromkeys(columns_by_code.values(), "value")
    value_exprs[COUNTRY_NAME_INDICATOR] = "struct(value, country_name)"
    pivot_exprs = {
        column: f"IF(indicator_code = {sql_string(code)}, {value_exprs[column]}, NULL)"
        for code, column in columns_by_code.items()
    }
    return (
        pivot_wide(records, INDICATOR_KEY, pivot_exprs)
        .selectExpr(
            "country_code",
            f"{COUNTRY_NAME_INDICATOR}.country_name",
            "year",
            *columns_by_code.values(),
            f"{timestamp_literal(run_time)} AS {LOADED_AT}",
        )
        .withColumn(COUNTRY_NAME_INDICATOR, F.col(f"{COUNTRY_NAME_INDICATOR}.value"))
    )


def load_indicators(
    warehouse: Warehouse, responses: DataFrame, run_time: datetime
) -> LoadReport:
    """Run the daily load: create the table, or append years after the lowest country watermark.

    Countries with a higher watermark get duplicate years; `load_per_country` avoids this. A retry
    with the same run time finds its commit marker on the table and appends nothing.
    """
    table = warehouse.table(RAW, INDICATORS_RAW)
    marker = CommitMarker("load_indicators", make_run_id(run_time))
    if table.exists():
        # A previous attempt may have failed between committing a version and updating the catalog.
        table.register()
    if table.has_mark(marker):
        return _build_load_report(warehouse, watermark.SKIP, 0)
    plan = watermark.plan_load(
        read_stored_indicators(warehouse), run_time.astimezone(UTC).year
    )
    if plan.mode == watermark.SKIP:
        return _build_load_report(warehouse, watermark.SKIP, 0)

    batch = table.stage(
        build_indicator_batch(
            responses, plan.years, run_time, get_indicator_columns(table)
        )
    )
    if batch.rows:
        publish = table.replace if plan.mode == watermark.FULL else table.append
        publish(batch, mark=marker)
    return _build_load_report(warehouse, plan.mode, batch.rows)


def load_per_country(
    warehouse: Warehouse, responses: DataFrame, run_time: datetime
) -> DataFrame:
    """Append only the years after each country's own watermark and return the appended rows."""
    table = warehouse.table(RAW, INDICATORS_RAW)
    year_range = (FIRST_YEAR, run_time.astimezone(UTC).year)
    incoming = build_indicator_batch(
        responses, year_range, run_time, get_indicator_columns(table)
    )
    country_watermarks = watermark.get_country_watermarks(
        read_stored_indicators(warehouse)
    )
    batch = table.stage(
        incoming.join(prepare_for_skew_join(country_watermarks), "country_code", "left")
        .filter("last_year IS NULL OR year > last_year")
        .drop("last_year")
    )
    if batch.rows:
        table.append(batch)
    _build_load_report(warehouse, watermark.APPEND, batch.rows)
    return batch.read()


def backfill_years(
    warehouse: Warehouse,
    responses: DataFrame,
    year_range: tuple[int, int],
    run_time: datetime,
) -> LoadReport:
    """Atomically overwrite the year partitions in the range for which the responses have rows."""
    table = warehouse.table(RAW, INDICATORS_RAW)
    batch = build_indicator_batch(
        responses, year_range, run_time, get_indicator_columns(table)
    )
    written = table.replace_partitions(batch, "year")
    return _build_load_report(warehouse, BACKFILL, written.rows)


def _build_load_report(warehouse: Warehouse, mode: str, rows_loaded: int) -> LoadReport:
    report = LoadReport(mode, rows_loaded, read_stored_indicators(warehouse).count())
    log.info("%s: %s", INDICATORS_RAW, report)
    return report
