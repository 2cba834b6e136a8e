"""Tests for parsing CSV lines and JSON pages. The malformed lines and bodies are synthetic."""

from __future__ import annotations

import json

import pytest

from carbonpanel.quality.deliveries import summarize_fetch_outcomes, infer_csv_schema
from carbonpanel.sources import co2_csv, pages
from carbonpanel.sources.tables import CO2_CSV_LINES, CO2_MEASURES, INDICATOR_PAGES
from tests.builders import (
    HEADER,
    RENEWABLE,
    body,
    make_csv_line,
    make_line_rows,
    record,
    make_response,
)
from tests.comparing import collect_sorted_rows

VALID_LINE = make_csv_line("AAA", 2000)
VALID_RECORD = record("AAA", "2020")


def test_each_line_gets_first_matching_outcome(frame):
    cases = [
        (HEADER, "skipped"),
        ("", "skipped"),
        (None, "skipped"),
        (" ", "wrong_width"),
        (VALID_LINE + ",", "wrong_width"),
        (VALID_LINE[:-1], "wrong_width"),
        (VALID_LINE + '"cut inside a quote', "wrong_width"),
        (VALID_LINE + "," * 30_000, "wrong_width"),
        (make_csv_line("AAA", "2000.5"), "bad_value"),
        (make_csv_line("AAA", 2**63), "bad_value"),
        (make_csv_line(None, 2000, ".."), "bad_value"),
        *(
            (make_csv_line("AAA", 2000, text), "bad_value")
            for text in (" 1", "1f", "inf", "-1e999")
        ),
        (make_csv_line(None, 2000), "no_code"),
        (make_csv_line("NA", 2000), "no_code"),
        (VALID_LINE.replace(",AAA,", ',"",'), "no_code"),
        ("#" + VALID_LINE, "loaded"),
        (make_csv_line("OWID_WRL", None), "loaded"),
    ]
    parsed_df = co2_csv.parse_lines(
        frame(CO2_CSV_LINES, make_line_rows([line for line, _ in cases]))
    )
    assert [
        row[1:] for row in collect_sorted_rows(parsed_df, "line_id", "line", "outcome")
    ] == cases


def test_fields_are_unquoted_and_cast_but_not_trimmed(frame):
    note = 'a "long" note, with a \\ ' * 500
    line = make_csv_line(
        " aaa", "+1990", "1.5e2", country='Birch, "Old"', gdp="NaN", source_note=note
    )
    parsed_df = co2_csv.parse_lines(frame(CO2_CSV_LINES, make_line_rows([line])))
    assert collect_sorted_rows(
        parsed_df, "country", "iso_code", "year", "co2", "gdp", "source_note"
    ) == [('Birch, "Old"', " aaa", 1990, 150.0, None, note)]


def test_csv_schema_is_derived_from_file_header(spark, tmp_path):
    header = ["year", "methane", "remark", "iso_code", "country", *CO2_MEASURES]
    measures = ",2" * len(CO2_MEASURES)
    lines = [
        ",".join(header),
        f"2001,7.5,1,AAA,Alder{measures}",
        f"2002,,late,AAA,Alder{measures}",
    ]
    (tmp_path / "co2.csv").write_text("\r\n".join(lines), encoding="utf-8-sig")
    lines_df = co2_csv.read_csv_files(spark, str(tmp_path))
    schema = co2_csv.read_csv_schema(spark, str(tmp_path))
    assert list(schema) == header
    loaded_df = co2_csv.parse_lines(lines_df, schema).filter("outcome = 'loaded'")
    assert collect_sorted_rows(loaded_df, "year", "methane", "remark", "co2") == [
        (2001, 7.5, "1", 2),
        (2002, None, "late", 2),
    ]


def test_rejects_csv_missing_required_columns(spark, tmp_path):
    (tmp_path / "co2.csv").write_text("<html>Try again later</html>")
    with pytest.raises(ValueError, match="lacks country, iso_code"):
        co2_csv.read_csv_schema(spark, str(tmp_path))


def test_rejects_files_with_mismatched_headers(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 500)
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("\n".join([HEADER, *[VALID_LINE] * 20]))
    assert co2_csv.read_csv_schema(spark, str(tmp_path)) == co2_csv.CURRENT_CSV_SCHEMA
    (tmp_path / "c.csv").write_text(
        f"{HEADER.replace('gdp,co2', 'co2,gdp', 1)}\n{VALID_LINE}"
    )
    with pytest.raises(ValueError, match="c.csv .*have different headers"):
        co2_csv.read_csv_schema(spark, str(tmp_path))


def test_single_nonconforming_value_widens_inferred_type(frame):
    lines = [VALID_LINE] * 50 + [make_csv_line("AAA", 2000, "0.5", gdp="..")]
    schema_df = infer_csv_schema(
        frame(CO2_CSV_LINES, make_line_rows(lines)), {"gdp": "double"}
    )
    rows = collect_sorted_rows(schema_df, "column_name", "inferred_type", "landed_type")
    types = {name: type_pair for name, *type_pair in rows}
    assert types["year"] == ["bigint", None]
    assert types["co2"] == types["cement_co2"] == ["double", None]
    assert types["gdp"] == ["string", "double"]


def test_parses_only_valid_json_with_record_array(frame):
    valid_body = body([VALID_RECORD] * 2)
    cases = [
        (valid_body, 2),
        (json.dumps(json.loads(valid_body), indent=2), 2),
        (
            json.dumps(
                [{"pages": 1, "source": {"note": '"},'}}, [VALID_RECORD], "more"]
            ),
            1,
        ),
        (json.dumps([None, [1, "two", [3], None]]), 4),
        (body([]), 0),
        *(
            (text, None)
            for text in (None, "", "{}", "<html>", '[{"message":[]}]', "[{},null]")
        ),
        *(
            (text, None)
            for text in (
                valid_body[:-1],
                valid_body + "]",
                valid_body + "}",
                valid_body.replace('"', "'"),
            )
        ),
        (body([record("AAA", "2020", float("nan"))]), None),
    ]
    responses = [
        make_response(response_id, text) for response_id, (text, _) in enumerate(cases)
    ]
    for with_fields in (True, False):
        parsed_df = pages.parse_responses(
            frame(INDICATOR_PAGES, responses), with_fields
        )
        counts = [
            count
            for _, count in collect_sorted_rows(
                parsed_df, "response_id", "record_count"
            )
        ]
        assert counts == [count for _, count in cases]


def test_records_require_country_code_year_and_numeric_value(frame, caplog):
    invalid = [
        *(record(code, "2020") for code in (None, "", 123)),
        *(record("AAA", date) for date in (None, "2020Q1", "20201")),
        *(record("AAA", "2020", value) for value in (None, "1.5", True, [1])),
    ]
    valid = [
        record("ÅÄ", "0999", 0, "Žižka"),
        record("AAA", "2020", 1e-7) | {"country": None},
    ]
    records_df = pages.extract_paginated_records(
        frame(INDICATOR_PAGES, [make_response(1, body(invalid + valid))])
    )
    assert collect_sorted_rows(
        records_df, "position", "country_code", "country_name", "year", "value"
    ) == [
        (11, "ÅÄ", "Žižka", 999, 0.0),
        (12, "AAA", None, 2020, 1e-7),
    ]
    assert "3 records whose date is not a year" in caplog.text


def test_load_and_audit_handle_duplicate_json_keys_consistently(frame):
    page = body([VALID_RECORD, record("BBB", "2020", "mistyped")])
    responses_df = frame(
        INDICATOR_PAGES,
        [make_response(1, page.replace('"date"', '"date":"1999","date"'))],
    )
    assert collect_sorted_rows(
        pages.extract_paginated_records(responses_df), "country_code", "year"
    ) == [("AAA", 2020)]
    assert collect_sorted_rows(
        summarize_fetch_outcomes(responses_df), "end_reason", "records_read"
    ) == [("complete", 2)]


def test_pagination_stops_at_last_missing_or_invalid_page(frame):
    page = body([VALID_RECORD], pages=3)
    rate_limited = object()
    fetches = {
        1: [(1, rate_limited), (1, page), (1, "{}"), (2, page), (3, page), (4, page)],
        2: [(1, page), (3, page)],
        3: [(0, page), (1, page), (2, "{}"), (2, page), (3, page)],
        4: [(1, rate_limited)],
        5: [(2, page)],
    }
    responses = [
        make_response(
            10 * fetch_id + i,
            None if text is rate_limited else text,
            page_no,
            fetch_id=fetch_id,
        )
        | {"http_status": 429 if text is rate_limited else 200}
        for fetch_id, fetch_responses in fetches.items()
        for i, (page_no, text) in enumerate(fetch_responses)
    ]
    responses_df = frame(INDICATOR_PAGES, responses[::-1])
    assert collect_sorted_rows(summarize_fetch_outcomes(responses_df)) == [
        (1, "complete", 6, 1, 3, 3, 1),
        (2, "missing_page", 2, 0, 1, 1, 1),
        (3, "bad_page", 5, 0, 1, 1, 3),
        (4, "missing_page", 1, 1, 0, 0, 0),
        (5, "missing_page", 1, 0, 0, 0, 1),
    ]
    pages_read = collect_sorted_rows(
        pages.extract_paginated_records(responses_df), "fetch_id", "page_no"
    )
    assert pages_read == [(1, 1), (1, 2), (1, 3), (2, 1), (3, 1)]


def test_reads_saved_page_files_as_responses(spark, tmp_path):
    (tmp_path / RENEWABLE).mkdir()
    for page in (1, 2, 10):
        (tmp_path / RENEWABLE / f"{page}.json").write_text(
            body([record("AAA", "2020", page)], 10)
        )
    records_df = pages.extract_paginated_records(
        pages.read_page_files(spark, str(tmp_path))
    )
    assert collect_sorted_rows(records_df, "indicator_code", "value") == [
        (RENEWABLE, 1.0),
        (RENEWABLE, 2.0),
    ]
