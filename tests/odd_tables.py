"""Generate small random test tables with nulls, ties, duplicates and malformed records."""

from __future__ import annotations

import json
from random import Random

from carbonpanel.sources import tables
from tests import builders

CODES = (None, "", "OWID", "OWIDX", "OWID_WRL", "owid_x", "aaa", " AAA", "AB", "ABCD")
COUNTRIES = (
    "AAA",
    "BBB",
    "CCC",
    "DDD",
    "ÅÄÖ",
    "ΑΒΓ",
    "ԱԲԳ",
    "𝐀𝐁𝐂",
    *(f"X{n}Z" for n in range(8)),
)
NAMES = (None, "Alder", "alder", 'Birch, "Old"', "Žižka", "Ω" * 300)
YEARS = (None, 1950, 1989, 1990, 1991, 1999, 2000, *range(2012, 2028), 9999)
SERIES = (*tables.INDICATOR_COLUMNS, builders.RENEWABLE, "XX.OTHER")

MALFORMED_BODIES = (
    None,
    "",
    "<html>",
    "{}",
    '[{"message":[]}]',
    '[{"pages":9},null]',
    "[{},[]]",
)
INVALID_NUMBERS = (
    "..",
    "<0.001",
    " 1",
    "1 ",
    "1d",
    "0x1p3",
    "inf",
    "1e999",
    "-1e999",
    "1,5",
    "+",
    "١",
)
VALID_NUMBERS = (
    "NaN",
    "NA",
    "",
    "1e3",
    "+.5",
    "5.",
    "-0",
    "007",
    "99999999999999999999",
)


class EdgeCaseRowGenerator(Random):
    def code(self) -> str | None:
        return self.choice(
            self.choice((CODES, COUNTRIES, COUNTRIES, COUNTRIES, COUNTRIES[:1]))
        )

    def amount(self) -> float | None:
        if self.random() < 0.3:
            return self.choice(
                (None, None, 0.0, -1.0, 4.0, 4.0, 10_000.5, 40_000.0, 40_001.0)
            )
        return round(self.uniform(0.1, 90), 3)

    def percentage(self) -> float | None:
        if self.random() < 0.4:
            return self.choice((None, None, 0.0, -0.5, 20.0, 50.0, 100.0, 100.0, 100.5))
        return round(self.uniform(0, 100), 1)

    def co2_row(self) -> dict:
        measures = {measure: self.amount() for measure in tables.CO2_MEASURES}
        metadata = {
            "country": self.choice(NAMES),
            "_ingested_at": builders.day(self.randrange(3)),
        }
        return builders.co2_row(self.code(), self.choice(YEARS), **measures, **metadata)

    def indicator_row(self) -> dict:
        values = {column: self.percentage() for column in tables.INDICATORS}
        year = self.choice([year for year in YEARS if year is None or year < 2025])
        row = builders.indicator_row(
            self.code(), year, load=self.randrange(3), **values
        )
        return row | {"country_name": self.choice(NAMES)}

    def record(self) -> dict:
        date = self.choice(
            (None, "2020Q1", " 202", "٢٠٢٠", "2020\n", *map(str, YEARS[1:]))
        )
        return builders.record(self.code(), date, self.percentage(), self.choice(NAMES))

    def polled(self, record_id: int) -> dict:
        row = builders.polled(
            record_id, self.randrange(12) / 3, self.record(), self.choice(SERIES)
        )
        return row | self.choice([{}] * 20 + [{"indicator": None}, {"country": None}])

    def revision(self, revision_id: int) -> dict:
        return builders.revision(
            revision_id, self.randrange(4), self.co2_row(), self.random() < 0.2
        )

    def line(self) -> str | None:
        row = self.co2_row() | {"source_note": self.choice(NAMES)}
        if self.random() < 0.3:
            column = self.choice(("year", "gdp", "cement_co2"))
            row[column] = self.choice(INVALID_NUMBERS + VALID_NUMBERS)
        line = builders.make_csv_line(row.pop("iso_code"), **row)
        malformed_lines = (
            None,
            "",
            builders.HEADER,
            line + ",",
            line[: self.randrange(len(line))],
        )
        return self.choice(malformed_lines) if self.random() < 0.1 else line

    def body(self, pages: int) -> str | None:
        invalid_records = (
            None,
            7,
            {},
            builders.record(123, "2020"),
            builders.record("AAA", "2020", "1"),
        )
        records = [self.record() for _ in range(25)] + self.sample(
            invalid_records, self.randrange(2)
        )
        payload = builders.body(records, pages)
        if self.random() < 0.1:
            return self.choice((*MALFORMED_BODIES, payload[:-1], payload + "x"))
        return self.choice(
            (payload, payload, json.dumps([{"pages": pages, "more": {}}, records, 1]))
        )

    def fetch(self, fetch_id: int) -> list[dict]:
        pages = self.randint(1, 3)
        series = SERIES[fetch_id % len(SERIES)]
        response_counts = self.choices((0, 1, 2), weights=(1, 4, 1), k=pages + 2)
        page_numbers = [
            page for page, count in enumerate(response_counts) for _ in range(count)
        ]
        return [
            builders.make_response(
                100 * fetch_id + index,
                self.body(pages),
                page,
                series,
                fetch_id=fetch_id,
            )
            | {"http_status": 503 if self.random() < 0.05 else 200}
            for index, page in enumerate(page_numbers)
        ]

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(rows, len(rows))


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = EdgeCaseRowGenerator(seed)
    lines = generator.with_copies([generator.line() for _ in range(500)])
    return {
        tables.CO2_RAW: generator.with_copies(
            [generator.co2_row() for _ in range(700)]
        ),
        tables.INDICATORS_RAW: generator.with_copies(
            [generator.indicator_row() for _ in range(900)]
        ),
        tables.CO2_REVISIONS: generator.with_copies(
            [generator.revision(n) for n in range(400)]
        ),
        tables.INDICATOR_RECORDS: generator.with_copies(
            [generator.polled(n) for n in range(1500)]
        ),
        tables.INDICATOR_PAGES: [
            row for fetch_id in range(28) for row in generator.fetch(fetch_id)
        ],
        tables.CO2_CSV_LINES: (
            builders.make_line_rows(lines[:200], "a.csv")
            + builders.make_line_rows(lines[200:], "b.csv", 201)
        ),
    }
