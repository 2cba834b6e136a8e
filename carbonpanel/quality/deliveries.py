"""Pre-load audits of the source CSV files and API responses."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonpanel.operators.bounded import create_small_df
from carbonpanel.sources import co2_csv, pages
from carbonpanel.sources.co2_csv import CURRENT_CSV_SCHEMA, CsvSchema


def count_line_outcomes(
    lines: DataFrame, schema: CsvSchema = CURRENT_CSV_SCHEMA
) -> DataFrame:
    """Count the lines per CSV file that would be skipped, rejected, dropped (no code) or loaded."""
    count_exprs = (
        f"count_if(outcome = '{outcome}') AS {outcome}" for outcome in co2_csv.OUTCOMES
    )
    parsed_df = co2_csv.parse_lines(lines, schema)
    return parsed_df.groupBy("file_name").agg(
        *map(F.expr, ["count(1) AS line_count", *count_exprs])
    )


def infer_csv_schema(
    lines: DataFrame,
    landed_types: Mapping[str, str],
    columns: Collection[str] = CURRENT_CSV_SCHEMA,
) -> DataFrame:
    """Infer each CSV column's type from all of its values and report it with the landed type."""
    kinds = co2_csv.FIELD_KINDS
    count_exprs = (
        F.expr(f"count_if(kind = '{kind}') AS {kind}_fields") for kind in kinds
    )
    kind_counts = (
        co2_csv.classify_fields(lines, columns).groupBy("position").agg(*count_exprs)
    )
    header_df = create_small_df(
        lines.sparkSession,
        (
            (name, position, landed_types.get(name))
            for position, name in enumerate(columns, start=1)
        ),
        "column_name STRING, position INT, landed_type STRING",
    )
    return header_df.join(kind_counts, "position", "left").selectExpr(
        "column_name",
        "position",
        *(f"coalesce({kind}_fields, 0) AS {kind}_fields" for kind in kinds),
        """CASE
               WHEN text_fields > 0 THEN 'string'
               WHEN integer_fields > 0 AND decimal_fields = 0 THEN 'bigint'
               ELSE 'double'
           END AS inferred_type""",
        "landed_type",
    )


def summarize_fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Report why each paginated fetch ended, with its failed request and unread page counts."""
    parsed_df = pages.parse_responses(responses, with_fields=False)
    pagination_stats = (
        pages.resolve_pagination(responses, parsed_df)
        .groupBy("fetch_id")
        .agg(
            F.expr("any(is_read AND is_last) AS is_complete"),
            F.expr("any(is_reached AND NOT is_read) AS met_bad_page"),
            F.expr("count_if(is_read) AS pages_read"),
            F.expr("sum(IF(is_read, record_count, 0)) AS records_read"),
            F.expr("count_if(NOT is_read) AS unread_pages"),
        )
    )
    request_stats = responses.groupBy("fetch_id").agg(
        F.expr("count(1) AS responses"),
        F.expr(f"count_if(http_status != {pages.HTTP_OK}) AS failed_responses"),
    )
    return request_stats.join(pagination_stats, "fetch_id", "left").selectExpr(
        "fetch_id",
        """CASE WHEN is_complete THEN 'complete' WHEN met_bad_page THEN 'bad_page'
                ELSE 'missing_page' END AS end_reason""",
        "responses",
        "failed_responses",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("pages_read", "records_read", "unread_pages")
        ),
    )
