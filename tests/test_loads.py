"""Tests for raw-layer loads: stored rows, quarantined rows, load reports and idempotency."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from carbonpanel.ingest import co2, indicators, upkeep, watermark
from carbonpanel.ingest.history import build_version_history
from carbonpanel.ingest.onboarding import OnboardingReport, onboard_indicator
from carbonpanel.plans.build import build_models
from carbonpanel.sources.tables import (
    CO2_CSV_LINES,
    CO2_RAW,
    CO2_REVISIONS,
    INDICATOR_PAGES,
    INDICATOR_RECORDS,
    INDICATORS_RAW,
)
from carbonpanel.storage.warehouse import RAW, STAGING
from tests.builders import (
    ACCESS,
    HEADER,
    RENEWABLE,
    co2_row,
    make_csv_line,
    day,
    indicator_row,
    make_line_rows,
    polled,
    record,
    revision,
    make_single_page_fetches,
)
from tests.comparing import collect_sorted_rows

RENEWABLE_SHARE_COLUMNS = ("country_code", "year", "renewable_energy_pct")


@pytest.fixture
def stored(warehouse):
    return lambda name, *columns: collect_sorted_rows(
        warehouse.table(RAW, name).read(), *columns
    )


@pytest.fixture
def responses(frame):
    """Return API responses with a renewable share of 9 for AAA and BBB from 2020 to 2022."""
    records = [
        record(code, str(year), 9)
        for code in ("AAA", "BBB")
        for year in range(2020, 2023)
    ]
    return frame(INDICATOR_PAGES, make_single_page_fetches({RENEWABLE: records}))


def test_refresh_overwrites_rows_and_schema(warehouse, frame, load_raw, stored):
    load_raw(co2_raw=[co2_row("OLD", 2000)])
    lines = [
        HEADER,
        *[make_csv_line("AAA", 1900, cement_co2=2)] * 2,
        make_csv_line(None, 2000),
        "cut,off",
    ]
    for _ in range(2):
        report = co2.refresh_co2(
            warehouse, frame(CO2_CSV_LINES, make_line_rows(lines)), day(9)
        )
        assert report == co2.RefreshReport(
            rows_read=4, rows_rejected=1, rows_kept=2, rows_loaded=2
        )
        assert (
            stored(CO2_RAW, "iso_code", "cement_co2", "_ingested_at")
            == [("AAA", 2, day(9))] * 2
        )
        assert stored(co2.REJECTED_LINES) == [(5, "co2.csv", "cut,off", "wrong_width")]


def test_failed_refresh_preserves_existing_table(spark, warehouse, load_raw, stored):
    load_raw(co2_raw=[co2_row("OLD", 2000)])
    line_expr = (
        f"IF(id = 7, raise_error('unreadable'), '{make_csv_line('AAA', 2000)}') AS line"
    )
    lines_df = spark.range(8).selectExpr(
        "id AS line_id", "'co2.csv' AS file_name", line_expr
    )
    with pytest.raises(PySparkException, match="unreadable"):
        co2.refresh_co2(warehouse, lines_df, day(9))
    assert stored(CO2_RAW, "iso_code") == [("OLD",)]


def test_revisions_insert_update_and_delete(warehouse, frame, load_raw, stored):
    load_raw(
        co2_raw=[
            co2_row(code, 2000, 1) for code in ("UPD", "UPD", "DEL", "OLD", "OLD", None)
        ]
    )
    feed = [
        revision(1, 2, co2_row("UPD", 2000, 2)),
        revision(2, 2, co2_row("UPD", 2000, None)),
        revision(3, 1, co2_row("UPD", 2000, 4)),
        revision(4, 1, co2_row("DEL", 2000), withdrawn=True),
        revision(5, 1, co2_row("NEW", 2000, 5)),
        revision(6, 1, co2_row("NOT", 2000), withdrawn=True),
        revision(7, 1, co2_row(None, 2000)),
    ]
    revisions_df = frame(CO2_REVISIONS, feed)
    expected = [(None, 1), ("NEW", 5), ("OLD", 1), ("OLD", 1), ("UPD", None)]
    assert co2.merge_revisions(warehouse, revisions_df) == co2.MergeReport(1, 1, 1, 1)
    assert stored(CO2_RAW, "iso_code", "co2") == expected
    co2.merge_revisions(warehouse, revisions_df)
    assert stored(CO2_RAW, "iso_code", "co2") == expected
    assert stored(co2.KEYLESS_REVISIONS, "revision_id") == [(7,)]


@pytest.mark.parametrize("order", [1, -1])
def test_merge_result_is_independent_of_feed_order(
    warehouse, frame, load_raw, stored, order
):
    load_raw(co2_raw=[co2_row("AAA", 2000, 1), co2_row("BBB", 2000, 1)])
    older = [
        revision(1, 2, co2_row("AAA", 2000, 2)),
        revision(2, 2, co2_row("BBB", 2000, 2)),
    ]
    newer = [
        revision(3, 9, co2_row("AAA", 2000, 9)),
        revision(4, 9, co2_row("BBB", 2000), True),
    ]
    null_key_rows = [
        revision(revision_id, 1, co2_row(None, 2000)) for revision_id in (5, 6, 6, 7)
    ]
    for feed in (older + null_key_rows[:3], newer + null_key_rows[2:])[::order]:
        co2.merge_revisions(warehouse, frame(CO2_REVISIONS, feed))
    assert stored(CO2_RAW, "iso_code", "co2") == [("AAA", 9)]
    assert stored(co2.KEYLESS_REVISIONS, "revision_id") == [(5,), (6,), (7,)]


def test_history_closes_version_on_withdrawal_and_ignores_unchanged_values(frame):
    feed = [
        revision(1, 1, co2_row("AAA", 2000, 1)),
        revision(2, 2, co2_row("AAA", 2000, 1), withdrawn=True),
        revision(3, 3, co2_row("AAA", 2000, 1)),
        revision(4, 4, co2_row("AAA", 2000, None)),
    ]
    raw_df = frame(CO2_RAW, [co2_row("AAA", 2000, 1)])
    versions_df = build_version_history(raw_df, frame(CO2_REVISIONS, feed))
    assert collect_sorted_rows(versions_df.drop("iso_code", "year")) == [
        (1, 1, day(0), day(2), False),
        (2, 1, day(3), day(4), False),
        (3, None, day(4), None, True),
    ]


@pytest.mark.parametrize(
    ("last_years", "mode", "years"),
    [
        ({}, "full", (1990, 2026)),
        ({"AAA": None}, "full", (1990, 2026)),
        ({"AAA": 0, "BBB": 2020}, "full", (1990, 2026)),
        ({"AAA": 2024, None: 2019, "BBB": None}, "append", (2020, 2026)),
        ({"AAA": 2025, "BBB": 2026}, "skip", None),
    ],
)
def test_load_plan_uses_minimum_country_watermark(frame, last_years, mode, years):
    rows = [indicator_row(code, year) for code, year in last_years.items()]
    plan = watermark.plan_load(frame(INDICATORS_RAW, rows), 2026)
    assert (plan.mode, plan.years) == (mode, years)


def test_initial_load_joins_indicators_and_fans_out_duplicate_keys(
    warehouse, frame, stored
):
    records_by_indicator = {
        RENEWABLE: [
            record("AAA", "2020", 1, "Alder"),
            record("AAA", "2020", 2, "Alnus"),
        ],
        ACCESS: [
            record("AAA", "2020", 3),
            record("AAA", "2020", 4),
            record("BBB", "2020", 5),
        ]
        + [record("BB", "2020"), record("BBB", "1989"), record("BBB", "2027")],
        "XX.OTHER": [record("CCC", "2020")],
    }
    responses_df = frame(
        INDICATOR_PAGES, make_single_page_fetches(records_by_indicator)
    )
    assert indicators.load_indicators(warehouse, responses_df, day(9)).table_rows == 5
    columns = (
        "country_code",
        "country_name",
        "renewable_energy_pct",
        "electricity_access_pct",
    )
    assert stored(INDICATORS_RAW, *columns) == [
        ("AAA", "Alder", 1, 3),
        ("AAA", "Alder", 1, 4),
        ("AAA", "Alnus", 2, 3),
        ("AAA", "Alnus", 2, 4),
        ("BBB", None, None, 5),
    ]


def test_load_without_valid_records_writes_nothing(warehouse, frame):
    responses_df = frame(
        INDICATOR_PAGES,
        make_single_page_fetches({RENEWABLE: [record("AAA", "2020", None)]}),
    )
    assert indicators.load_indicators(warehouse, responses_df, day(9)).table_rows == 0
    assert warehouse.tables() == []


def test_incremental_load_appends_new_years_once_per_run(
    warehouse, load_raw, stored, responses
):
    load_raw(
        indicators_raw=[indicator_row("AAA", 2022, 1), indicator_row("LAG", 2021, 1)]
    )
    first_report, retry_report = (
        indicators.load_indicators(warehouse, responses, day(9)) for _ in range(2)
    )
    assert first_report == indicators.LoadReport("append", rows_loaded=2, table_rows=4)
    assert retry_report == indicators.LoadReport("skip", rows_loaded=0, table_rows=4)
    assert stored(INDICATORS_RAW, *RENEWABLE_SHARE_COLUMNS) == [
        ("AAA", 2022, 1),
        ("AAA", 2022, 9),
        ("BBB", 2022, 9),
        ("LAG", 2021, 1),
    ]


def test_unreadable_table_is_not_treated_as_missing(
    warehouse, frame, responses, tmp_path
):
    table = warehouse.table(RAW, INDICATORS_RAW)
    # Deliberately not a Parquet file.
    (tmp_path / "broken.parquet").write_text("no columns in here")
    table.adopt(str(tmp_path / "broken.parquet"), frame(INDICATORS_RAW, []).schema)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        indicators.load_indicators(warehouse, responses, day(9))
    assert table.version() == 1


def test_per_country_watermark_skips_already_loaded_years(
    warehouse, load_raw, responses
):
    load_raw(indicators_raw=[indicator_row("AAA", 2021), indicator_row("BBB", None)])
    appended_df = indicators.load_per_country(warehouse, responses, day(9))
    expected = [("AAA", 2022), ("BBB", 2020), ("BBB", 2021), ("BBB", 2022)]
    assert collect_sorted_rows(appended_df, "country_code", "year") == expected
    assert indicators.load_per_country(warehouse, responses, day(10)).isEmpty()


def test_backfill_overwrites_only_fetched_years(warehouse, load_raw, stored, responses):
    load_raw(
        indicators_raw=[
            indicator_row("OLD", year, 1) for year in (None, 2019, 2020, 2021)
        ]
    )
    for _ in range(2):
        indicators.backfill_years(warehouse, responses, (2019, 2020), day(9))
        assert stored(INDICATORS_RAW, *RENEWABLE_SHARE_COLUMNS) == [
            ("AAA", 2020, 9),
            ("BBB", 2020, 9),
            *(("OLD", year, 1) for year in (None, 2019, 2021)),
        ]


def test_repeated_compaction_preserves_provenance_and_null_key_rows(
    warehouse, load_raw, stored
):
    duplicates = [
        indicator_row("AAA", 2020, share, load_day)
        for share, load_day in ((9, 1), (2, 3), (1, 3))
    ]
    load_raw(indicators_raw=[*duplicates, indicator_row("AAA", None, 7)])
    for _ in range(2):
        assert upkeep.compact_indicators(warehouse) == 1
        columns = (
            "renewable_energy_pct",
            "first_ingested_at",
            "_ingested_at",
            "rows_merged",
        )
        assert stored(INDICATORS_RAW, *columns) == [(2, day(1), day(3), 3)]
        assert stored(upkeep.KEYLESS_ROWS, *RENEWABLE_SHARE_COLUMNS) == [
            ("AAA", None, 7)
        ]


def test_upsert_applies_only_records_newer_than_target_row(
    warehouse, frame, load_raw, stored
):
    codes = ("AAA", "BBB", "CCC")
    load_raw(indicators_raw=[indicator_row(code, 2020, 1, load=5) for code in codes])
    feed = [
        polled(1, 6, record("AAA", "2020", 0)),
        polled(2, 7, record("AAA", "2020", None)),
        polled(3, 5, record("BBB", "2020", 9)),
        polled(4, 1, record("NEW", "2020", 9)),
    ]
    records_df = frame(INDICATOR_RECORDS, feed)
    assert upkeep.upsert_records(warehouse, records_df) == upkeep.UpsertReport(1, 1, 2)
    assert upkeep.upsert_records(warehouse, records_df) == upkeep.UpsertReport(0, 0, 4)
    assert stored(
        INDICATORS_RAW, "country_code", "renewable_energy_pct", "_ingested_at"
    ) == [
        ("AAA", 0, day(6)),
        ("BBB", 1, day(5)),
        ("CCC", 1, day(5)),
        ("NEW", 9, day(1)),
    ]


def test_new_indicator_is_backfilled_and_included_in_later_loads(
    warehouse, frame, load_raw, stored
):
    load_raw(
        indicators_raw=[*[indicator_row("AAA", 2020, 1)] * 2, indicator_row(None, 2020)]
    )
    build_models(warehouse, day(1), "stg_indicators")
    staged_rows = collect_sorted_rows(warehouse.view(STAGING, "stg_indicators").read())
    loss_records = [
        record("AAA", *observation)
        for observation in (("2020", -1), ("2020", 0), ("2021", 5))
    ]
    responses_df = frame(
        INDICATOR_PAGES, make_single_page_fetches({"X.LOSS": loss_records})
    )
    for _ in range(2):
        report = onboard_indicator(warehouse, responses_df, "X.LOSS", "loss", day(2))
        assert report == OnboardingReport(
            rows_filled=2, rows_left_null=1, records_set_aside=1
        )
    assert stored("loss_unmatched", "year") == [(2021,)]
    assert (
        collect_sorted_rows(warehouse.view(STAGING, "stg_indicators").read())
        == staged_rows
    )
    with pytest.raises(ValueError, match="already has"):
        onboard_indicator(warehouse, responses_df, "X.OTHER", "year", day(2))

    indicators.load_indicators(warehouse, responses_df, day(3))
    upkeep.compact_indicators(warehouse)
    catalog_df = warehouse.spark.table(warehouse.table(RAW, INDICATORS_RAW).sql_name)
    assert collect_sorted_rows(catalog_df, "year", "loss") == [(2020, 0), (2021, 5)]
