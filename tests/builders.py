"""Test data builders for the landed tables. All countries and values are synthetic."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carbonpanel.sources.co2_csv import CURRENT_CSV_SCHEMA
from carbonpanel.sources.tables import INDICATOR_CODES, SCHEMAS, landed_path

RENEWABLE = INDICATOR_CODES["renewable_energy_pct"]
ACCESS = INDICATOR_CODES["electricity_access_pct"]
HEADER = ",".join(CURRENT_CSV_SCHEMA)


def day(offset_days: float) -> datetime:
    """Return the UTC timestamp `offset_days` days after 2026-01-01."""
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(days=offset_days)


def co2_row(
    code: str | None, year: int | None, co2: float | None = 10.0, **overrides
) -> dict:
    defaults = {"country": f"Land {code}", "population": 1e6, "_ingested_at": day(0)}
    return defaults | {"iso_code": code, "year": year, "co2": co2} | overrides


def indicator_row(
    code: str | None,
    year: int | None,
    renewable: float | None = None,
    load: float = 0,
    **overrides,
) -> dict:
    key = {"country_code": code, "year": year}
    return (
        key | {"renewable_energy_pct": renewable, "_ingested_at": day(load)} | overrides
    )


def revision(
    revision_id: int, release_day: float, row: dict, withdrawn: bool = False
) -> dict:
    return row | {
        "revision_id": revision_id,
        "released_at": day(release_day),
        "withdrawn": withdrawn,
    }


def record(
    code: object, date: object, value: object = 1.0, country_name: str | None = "Land"
) -> dict:
    """Build one observation in the indicator API's response format."""
    country = {"id": "X", "value": country_name}
    return {"country": country, "countryiso3code": code, "date": date, "value": value}


def polled(
    record_id: int, fetch_day: float, observation: dict, indicator: str = RENEWABLE
) -> dict:
    series = {"id": indicator, "value": "Title"}
    return observation | {
        "record_id": record_id,
        "fetched_at": day(fetch_day),
        "indicator": series,
    }


def body(records: list, pages: int = 1) -> str:
    return json.dumps(
        [{"pages": pages, "per_page": 500}, records], separators=(",", ":")
    )


def make_response(
    response_number: int,
    body_text: str | None,
    page: int = 1,
    indicator: str = RENEWABLE,
    **overrides,
) -> dict:
    request = {"fetch_id": 1, "page_no": page, "indicator_code": indicator}
    response = {
        "response_id": response_number,
        "http_status": 200,
        "fetched_at": day(0),
        "body": body_text,
    }
    return request | response | overrides


def make_single_page_fetches(
    records_by_indicator: Mapping[str, list[dict]],
) -> list[dict]:
    """Build one complete single-page fetch per indicator."""
    return [
        make_response(fetch_id, body(records), indicator=indicator, fetch_id=fetch_id)
        for fetch_id, (indicator, records) in enumerate(records_by_indicator.items())
    ]


def make_csv_line(code: str | None, year: object, co2: object = 10, **overrides) -> str:
    row = co2_row(code, year, co2, **overrides)
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        row.get(column) for column in CURRENT_CSV_SCHEMA
    )
    return buffer.getvalue()


def make_line_rows(
    lines: list[str | None], file_name: str = "co2.csv", first_line_id: int = 1
) -> list[dict]:
    return [
        {"line_id": line_id, "file_name": file_name, "line": line}
        for line_id, line in enumerate(lines, start=first_line_id)
    ]


def as_arrow(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def write_landed_tables(data_dir: Path, rows_by_table: Mapping[str, list[dict]]) -> str:
    data_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            as_arrow(table_name, rows_by_table.get(table_name, [])),
            landed_path(str(data_dir), table_name),
        )
    return str(data_dir)
