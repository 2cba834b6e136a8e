"""Parse the indicator API's paginated responses, each a JSON array of a header and its records."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carbonpanel.functions.rules import parse_year
from carbonpanel.operators.bounded import broadcast_if_small, repartition_scan
from carbonpanel.operators.sequence import with_neighbours
from carbonpanel.operators.slicing import plan_slicing
from carbonpanel.storage.scratch import materialize

log = logging.getLogger(__name__)

HTTP_OK = 200
_IS_SUCCESSFUL = f"http_status = {HTTP_OK}"

# Matches exactly one row per response in the output of `flatten_responses`.
_IS_FIRST_RESPONSE_ROW = "coalesce(position, 1) = 1"
_HAS_CODE_AND_VALUE = "country_code IS NOT NULL AND value IS NOT NULL"

# Headers and records are parsed with a single schema that combines their fields.
_HEADER_FIELDS = "pages: DOUBLE"
_RECORD_FIELDS = "country: STRUCT<value: STRING>, countryiso3code: STRING, date: STRING, value: DOUBLE"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Matches the text before a body's first closing brace, provided that brace closes the header.
_PLAIN_HEADER = r'\A\s*\[\s*\{(?:[^{"]++|"[^"\\]*+")*+\z'

# Matches a country code key with a non-string, non-null value. Spark would coerce 123 to '123'.
_MISTYPED_CODE = r'"countryiso3code"(?=\s*+:\s*+[^"n])'


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `<indicator code>/<page number>.json` files as rows of the response table."""
    files = spark.read.text(
        path, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return files.selectExpr(
        "xxhash64(_metadata.file_path) AS response_id",
        "xxhash64(regexp_replace(_metadata.file_path, '[^/]+$', '')) AS fetch_id",
        "split_part(_metadata.file_path, '/', -2) AS indicator_code",
        "CAST(split_part(_metadata.file_name, '.', 1) AS INT) AS page_no",
        f"{HTTP_OK} AS http_status",
        "_metadata.file_modification_time AS fetched_at",
        "value AS body",
    )


def parse_responses(responses: DataFrame, with_fields: bool = True) -> DataFrame:
    """Parse successful responses, replacing the body with `pages`, `record_count` and `records`.

    The last two are null if the body is invalid JSON or has no array of records. If
    `with_fields` is false, records are only counted, which is faster.

    Wrapping the header in brackets turns the body into an array of arrays of objects, which one
    `from_json` call can parse. The few bodies with other shapes are first normalized via VARIANT.

    JSON objects may have duplicate keys. `from_json` keeps the last value, and the session is
    configured to parse variants the same way, so both paths accept the same bodies.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    fields = f"{_HEADER_FIELDS}, {_RECORD_FIELDS}" if with_fields else _HEADER_FIELDS
    schema = f"body ARRAY<ARRAY<STRUCT<{fields}>>>, whole BOOLEAN, misfit STRING"

    def parse_body(body: Column) -> Column:
        return F.from_json(_wrap_in_envelope(body), schema, _STRICT_JSON)

    matches_schema = F.expr("usual.whole IS TRUE AND usual.misfit IS NULL")
    return (
        repartition_scan(responses.filter(_IS_SUCCESSFUL), "response_id")
        .withColumn("usual", parse_body(_wrap_header_in_array()))
        .withColumn(
            "parts",
            F.when(matches_schema, F.col("usual")).otherwise(
                parse_body(_normalize_body())
            )["body"],
        )
        .selectExpr(
            *(column for column in responses.columns if column != "body"),
            "get(get(parts, 0), 0).pages AS pages",
            "array_size(get(parts, 1)) AS record_count",
            "get(parts, 1) AS records",
        )
    )


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Explode successful responses into records. An empty one yields a row with null `position`.

    `country_code` is null unless the source field is a non-empty string, `value` unless it is a
    JSON number, and `year` unless the record's date is a year.
    """
    parsed = parse_responses(responses)
    response_columns = [column for column in parsed.columns if column != "records"]
    return parsed.selectExpr(
        *response_columns, "posexplode_outer(records) AS (offset, record)"
    ).selectExpr(
        *response_columns,
        "offset + 1 AS position",
        "nullif(record.countryiso3code, '') AS country_code",
        "record.country.value AS country_name",
        f"{parse_year('record.date')} AS year",
        "record.value",
    )


def resolve_pagination(responses: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return the earliest `parsed` response per page, flagged by replaying pagination from page 1.

    A page `is_reached` if every earlier page exists, has records and is not the last. It
    `is_read` if it also has records itself, and `is_last` if its header reports no more pages.
    """
    first_responses = (
        parsed.groupBy("fetch_id", "page_no")
        .agg(F.expr("min(struct(response_id, pages, record_count)) AS answer"))
        .selectExpr(
            "fetch_id",
            "page_no",
            "answer.response_id",
            "coalesce(answer.record_count, 0) AS record_count",
            "(page_no >= answer.pages) IS TRUE AS is_last",
        )
    )
    has_next_page = "IF(page_no >= 1 AND record_count > 0 AND NOT is_last, 1L, 0L)"
    slicing = plan_slicing(responses, ["fetch_id"], ["page_no"])
    return (
        with_neighbours(first_responses, slicing, ["page_no"], has_next_page)
        .selectExpr(
            *first_responses.columns,
            f"page_no = 1 + running_total - {has_next_page} AS is_reached",
        )
        .selectExpr("*", "is_reached AND record_count > 0 AS is_read")
    )


def extract_paginated_records(
    responses: DataFrame, predicate: str = "true"
) -> DataFrame:
    """Return records on `is_read` pages that match `predicate` and have a code, year and value.

    Each body is parsed once, and resolving pagination shuffles only one narrow row per
    response. Logs a warning with the number of records whose date is not a year.
    """
    observation = Observation()
    record_filter = f"{_HAS_CODE_AND_VALUE} AND year IS NOT NULL AND ({predicate})"
    flattened = materialize(
        flatten_responses(responses.drop("fetched_at"))
        .drop("http_status")
        .observe(
            observation,
            F.expr(f"count_if({_HAS_CODE_AND_VALUE} AND year IS NULL) AS misdated"),
        )
        .filter(f"{_IS_FIRST_RESPONSE_ROW} OR {record_filter}")
    )
    if invalid_date_count := observation.get.get("misdated"):
        log.warning(
            "the responses hold %d records whose date is not a year", invalid_date_count
        )

    read_pages = resolve_pagination(
        responses, flattened.filter(_IS_FIRST_RESPONSE_ROW)
    ).filter("is_read")
    # Anti-join on the skipped responses: there are far fewer, so they stay broadcastable longer.
    successful_ids = responses.filter(_IS_SUCCESSFUL).select("response_id")
    skipped_ids = successful_ids.join(read_pages, "response_id", "left_anti")
    return (
        flattened.filter(record_filter)
        .join(broadcast_if_small(skipped_ids), "response_id", "left_anti")
        .drop("response_id", "pages", "record_count")
    )


def _wrap_header_in_array() -> Column:
    """Rewrite the body as `[[header], records]`; null if adding two brackets is not enough."""
    header = F.substring_index("body", "}", 1)
    rest = F.substr("body", F.length(header) + 2)
    can_wrap = header.rlike(_PLAIN_HEADER) & ~F.col("body").rlike(_MISTYPED_CODE)
    return F.when(can_wrap, F.concat(F.lit("["), header, F.lit("}]"), rest))


def _normalize_body() -> Column:
    """Normalize any valid body to `[[header], records]`, nulling values of the wrong JSON type."""
    document = F.try_parse_json(
        _wrap_in_envelope(F.regexp_replace("body", _MISTYPED_CODE, '"ignored"'))
    )
    header = F.try_variant_get(document, "$.body[0]", "MAP<STRING, VARIANT>")
    records = F.try_variant_get(document, "$.body[1]", "ARRAY<MAP<STRING, VARIANT>>")
    is_fully_parsed = F.try_variant_get(document, "$.whole", "BOOLEAN")
    return F.when(is_fully_parsed, F.to_json(F.array(F.array(header), records)))


def _wrap_in_envelope(body: Column) -> Column:
    """Wrap the body in a JSON object so that Spark rejects trailing text instead of ignoring it."""
    return F.concat(F.lit('{"body":'), body, F.lit(',"whole":true}'))
