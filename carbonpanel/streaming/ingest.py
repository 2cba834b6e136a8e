"""Exactly-once streaming ingestion of CSV lines and API responses.

Each stream commits valid and invalid rows together to one table, so they stay consistent if the
stream is interrupted. Separate reader functions return each subset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carbonpanel.functions.rules import is_iso3
from carbonpanel.models.staging import IS_STAGED_CO2, STAGED_CO2_COLUMNS
from carbonpanel.sources.co2_csv import (
    CURRENT_CSV_SCHEMA,
    IS_REJECTED,
    LOADED,
    CsvSchema,
    parse_lines,
)
from carbonpanel.sources.pages import flatten_responses
from carbonpanel.sources.tables import LOADED_AT
from carbonpanel.storage.warehouse import LIVE, Warehouse
from carbonpanel.streaming.runtime import append_stream

PARSED_LINES = "parsed_lines"
FLATTENED_RESPONSES = "flattened_responses"

_REJECTED_LINE_COLUMNS = ("file_name", "line", "outcome")
_OBSERVATION_COLUMNS = (
    "position",
    "indicator_code",
    "country_code",
    "country_name",
    "year",
    "value",
)


def stage_csv_lines(
    warehouse: Warehouse,
    lines_df: DataFrame,
    interval: str | None = None,
    layout: CsvSchema = CURRENT_CSV_SCHEMA,
) -> StreamingQuery:
    """Parse incoming CSV lines into the table read by `staged_rows` and `read_rejected_lines`.

    The rejected line count is reported as an observed metric in each batch's progress.
    """
    parsed_df = (
        parse_lines(lines_df, layout)
        .observe(PARSED_LINES, F.expr(f"count_if({IS_REJECTED}) AS rejected"))
        .filter(f"{IS_REJECTED} OR (outcome = '{LOADED}' AND {IS_STAGED_CO2})")
        .withColumn(LOADED_AT, F.current_timestamp())
        .withColumn("line", F.expr(f"IF({IS_REJECTED}, line, NULL)"))
        .selectExpr("line_id", *STAGED_CO2_COLUMNS, *_REJECTED_LINE_COLUMNS)
    )
    return append_stream(warehouse, PARSED_LINES, parsed_df, interval)


def staged_rows(warehouse: Warehouse) -> DataFrame:
    """Return the successfully ingested lines in the staging schema, plus `line_id`."""
    parsed_df = warehouse.table(LIVE, PARSED_LINES).read()
    return parsed_df.filter(f"outcome = '{LOADED}'").drop(*_REJECTED_LINE_COLUMNS)


def read_rejected_lines(warehouse: Warehouse) -> DataFrame:
    """Return the malformed lines, with the rejection reason in `outcome`."""
    parsed_df = warehouse.table(LIVE, PARSED_LINES).read()
    return parsed_df.filter(IS_REJECTED).select("line_id", *_REJECTED_LINE_COLUMNS)


def flatten_pages(
    warehouse: Warehouse, responses: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Flatten each incoming response independently of the other pages in its fetch.

    Read the output with `observations` and `read_malformed_responses`. The malformed response
    count is reported as an observed metric in each batch's progress.
    """
    is_valid = f"value IS NOT NULL AND year IS NOT NULL AND {is_iso3('country_code')}"
    flattened_df = (
        flatten_responses(responses.drop("fetch_id", "page_no"))
        .withColumn("is_readable", F.expr("record_count IS NOT NULL"))
        .filter(f"NOT is_readable OR ({is_valid})")
        .select("response_id", *_OBSERVATION_COLUMNS, "fetched_at", "is_readable")
        .observe(FLATTENED_RESPONSES, F.expr("count_if(NOT is_readable) AS unreadable"))
    )
    return append_stream(warehouse, FLATTENED_RESPONSES, flattened_df, interval)


def observations(warehouse: Warehouse) -> DataFrame:
    """Return ingested records with a numeric value, a three-character country code and a year."""
    flattened_df = warehouse.table(LIVE, FLATTENED_RESPONSES).read()
    return flattened_df.filter("is_readable").drop("is_readable")


def read_malformed_responses(warehouse: Warehouse) -> DataFrame:
    """Return responses whose body is not a JSON array of the form `[header, records]`."""
    flattened_df = warehouse.table(LIVE, FLATTENED_RESPONSES).read()
    return flattened_df.filter("NOT is_readable").select(
        "response_id", "indicator_code", "fetched_at"
    )
