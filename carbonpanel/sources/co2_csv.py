"""Parse the wide CO2 CSV from text lines into typed rows, with a load outcome for every line.

Lines are validated with a regex before they reach Spark's CSV parser, which would otherwise accept
an unclosed quote on a truncated line, read ' 1' and '1f' as numbers, and fail the job on an
extremely wide line.
"""

from __future__ import annotations

import csv
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonpanel.operators.bounded import collect_small, repartition_scan
from carbonpanel.sources.tables import CO2_MEASURES

# Ordered mapping of a release's column names to SQL types. Only the year is a BIGINT.
CsvSchema = Mapping[str, str]

_REQUIRED_COLUMNS = {"country": "STRING", "iso_code": "STRING", "year": "BIGINT"}
_REQUIRED_COLUMNS |= dict.fromkeys(CO2_MEASURES, "DOUBLE")
CURRENT_CSV_SCHEMA: CsvSchema = _REQUIRED_COLUMNS | {
    "cement_co2": "DOUBLE",
    "source_note": "STRING",
}

# Null markers used by the source, in addition to empty fields.
NOT_A_NUMBER, NOT_AVAILABLE = "NaN", "NA"

SKIPPED, WRONG_WIDTH, BAD_VALUE, NO_CODE, LOADED = OUTCOMES = (
    "skipped",
    "wrong_width",
    "bad_value",
    "no_code",
    "loaded",
)
IS_REJECTED = f"outcome IN ('{WRONG_WIDTH}', '{BAD_VALUE}')"

FIELD_KINDS = ("null", "integer", "decimal", "text")

# A string of these characters is a valid decimal number if and only if the cast succeeds.
_DIGITS = "[-+.0-9eE]*+"
_NUMBER = f"(?:{NOT_A_NUMBER}|{NOT_AVAILABLE}|{_DIGITS})"
_NUMERIC_FIELD = f'(?:{_NUMBER}|"{_NUMBER}")'
_ANY_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'

_CSV_OPTIONS = {
    "escape": '"',
    "nullValue": NOT_AVAILABLE,
    "emptyValue": NOT_AVAILABLE,
    "nanValue": NOT_A_NUMBER,
    "columnNameOfCorruptRecord": "_misfit",
}


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read downloaded CSV files as text lines, matching the schema of the landed line table."""
    return spark.read.text(path).selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_name AS file_name",
        "value AS line",
    )


def read_csv_schema(spark: SparkSession, path: str) -> CsvSchema:
    """Derive the schema from the downloaded CSV files, which must all have the same header.

    A column that is new in this release is inferred as DOUBLE, or STRING if any value is text.
    """
    first_lines = (
        spark.read.text(path)
        .filter("_metadata.file_block_start = 0")
        .selectExpr(
            "_metadata.file_path", "value", "monotonically_increasing_id() AS line_id"
        )
        .groupBy("file_path")
        .agg(F.expr("min_by(value, line_id) AS header"))
    )
    headers = (
        first_lines.groupBy("header").agg(F.expr("min(file_path) AS file")).take(2)
    )
    if len(headers) > 1:
        raise ValueError(
            f"{headers[0].file} and {headers[1].file} have different headers"
        )
    header = next(csv.reader([headers[0].header])) if headers else []
    if missing_columns := [name for name in _REQUIRED_COLUMNS if name not in header]:
        raise ValueError(f"the download's header lacks {', '.join(missing_columns)}")
    schema = {name: CURRENT_CSV_SCHEMA.get(name, "DOUBLE") for name in header}
    if new_columns := {
        pos: name
        for pos, name in enumerate(header, 1)
        if name not in CURRENT_CSV_SCHEMA
    }:
        fields = classify_fields(read_csv_files(spark, path), header)
        text_positions = fields.filter("kind = 'text'").select("position").distinct()
        schema |= {
            new_columns[pos]: "STRING"
            for (pos,) in collect_small(text_positions)
            if pos in new_columns
        }
    return schema


def parse_lines(lines: DataFrame, schema: CsvSchema = CURRENT_CSV_SCHEMA) -> DataFrame:
    """Add typed columns to each line and set `outcome` to the first of OUTCOMES that applies."""
    columns = list(schema)
    measures = [name for name in columns if schema[name] == "DOUBLE"]
    field_patterns = [
        _ANY_FIELD if schema[name] == "STRING" else _NUMERIC_FIELD for name in columns
    ]

    value_exprs = {name: _string_field_sql(name) for name in columns}
    value_exprs |= {name: f"nanvl(record.`{name}`, NULL)" for name in measures}
    value_exprs |= {"year": f"try_cast({_string_field_sql('year')} AS BIGINT)"}
    measures_sql = ", ".join(f"record.`{name}`" for name in measures)
    has_bad_value = f"""
        record IS NULL OR record._misfit IS NOT NULL
        OR arrays_overlap(array({measures_sql}), array(double('inf'), double('-inf')))
        OR ({_string_field_sql("year")} IS NOT NULL AND {value_exprs["year"]} IS NULL)"""
    outcome = (
        F.when(_is_skipped(columns), SKIPPED)
        .when(
            F.isnull("record") & ~_matches_field_patterns([_ANY_FIELD] * len(columns)),
            WRONG_WIDTH,
        )
        .when(F.expr(has_bad_value), BAD_VALUE)
        .when(F.expr(f"{value_exprs['iso_code']} IS NULL"), NO_CODE)
        .otherwise(LOADED)
    )
    return (
        _with_parsed_record(lines, field_patterns, {**schema, "year": "STRING"})
        .withColumn("outcome", outcome)
        .selectExpr(
            *lines.columns,
            *(f"{value_exprs[name]} AS `{name}`" for name in columns),
            "outcome",
        )
    )


def classify_fields(lines: DataFrame, columns: Collection[str]) -> DataFrame:
    """Return each field's `position` and `kind` (see FIELD_KINDS), skipping wrong-width lines."""
    data_lines = lines.filter(~_is_skipped(columns))
    return (
        _with_parsed_record(
            data_lines, [_ANY_FIELD] * len(columns), dict.fromkeys(columns, "STRING")
        )
        .filter("record IS NOT NULL")
        .selectExpr(
            f"posexplode(array({', '.join(map(_string_field_sql, columns))})) AS (offset, field)"
        )
        .selectExpr(
            "offset + 1 AS position",
            rf"""CASE
                    WHEN field IS NULL THEN 'null'
                    WHEN field NOT RLIKE r'\A{_DIGITS}\z' THEN 'text'
                    WHEN field NOT LIKE '%.%' AND try_cast(field AS BIGINT) IS NOT NULL
                        THEN 'integer'
                    WHEN abs(try_cast(field AS DOUBLE)) < double('inf') THEN 'decimal'
                    ELSE 'text'
                END AS kind""",
        )
    )


def _with_parsed_record(
    lines: DataFrame, field_patterns: Sequence[str], schema: CsvSchema
) -> DataFrame:
    """Add the parsed `record` column, which is null if the line does not match `field_patterns`."""
    schema_ddl = ", ".join(
        [
            *(f"`{name}` {data_type}" for name, data_type in schema.items()),
            "_misfit STRING",
        ]
    )
    record = F.from_csv(
        F.when(_matches_field_patterns(field_patterns), F.col("line")),
        schema_ddl,
        _CSV_OPTIONS,
    )
    # Exploding a single-element array stops Catalyst from inlining from_csv into later filters.
    return repartition_scan(lines, "line_id").withColumn(
        "record", F.explode(F.array(record))
    )


def _matches_field_patterns(field_patterns: Sequence[str]) -> Column:
    return F.col("line").rlike(rf"\A{','.join(field_patterns)}\z")


def _is_skipped(columns: Collection[str]) -> Column:
    return F.isnull("line") | F.col("line").isin("", ",".join(columns))


def _string_field_sql(column: str) -> str:
    return f"IF(record.`{column}` = '{NOT_A_NUMBER}', NULL, record.`{column}`)"
