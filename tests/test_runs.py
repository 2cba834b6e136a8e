"""End-to-end runs: quality gates, retries, restarts, quarantine, partial refreshes and catalog."""

from __future__ import annotations

from datetime import timedelta
from itertools import chain
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from carbonpanel.functions.rules import EMISSION_ID
from carbonpanel.models import graph
from carbonpanel.models.definition import GRAIN
from carbonpanel.plans import comparison, daily, summaries
from carbonpanel.plans.build import build_gated, build_models
from carbonpanel.plans.catalog import CATALOG
from carbonpanel.plans.comparison import LEFT_OVER_ROWS, compare_targets
from carbonpanel.plans.quarantine import build_with_quarantine
from carbonpanel.plans.queries import catalog_and_lineage
from carbonpanel.plans.refresh import refresh_revised_countries
from carbonpanel.plans.steps import RunStopped
from carbonpanel.sources.tables import (
    CO2_CSV_LINES,
    CO2_REVISIONS,
    INDICATOR_PAGES,
    INDICATORS_RAW,
)
from carbonpanel.storage.relations import Table
from carbonpanel.storage.scratch import materialize
from carbonpanel.storage.warehouse import AUDIT, PROD, RAW, Warehouse
from tests.builders import (
    RENEWABLE,
    co2_row,
    make_csv_line,
    day,
    indicator_row,
    make_line_rows,
    record,
    revision,
    make_single_page_fetches,
)
from tests.comparing import get_physical_plan, collect_sorted_rows

NO_DELAY = timedelta(0)


@pytest.fixture
def delivery(frame):
    lines = make_line_rows(
        [make_csv_line("AAA", 2020, 4), make_csv_line("AAA", 2021, 6)]
    )
    responses = make_single_page_fetches({RENEWABLE: [record("AAA", "2021", 55)]})
    return daily.SourceInputs(
        frame(CO2_CSV_LINES, lines), frame(INDICATOR_PAGES, responses)
    )


@pytest.fixture
def published(warehouse):
    return lambda name, *columns: collect_sorted_rows(
        graph.relation(warehouse, name).read(), *columns
    )


def test_resumed_run_executes_each_step_once(warehouse, load_raw, delivery, published):
    load_raw(indicators_raw=[indicator_row("LAG", 2019)])
    for step in daily.STEP_NAMES:
        with pytest.raises(RunStopped):
            daily.run_daily(warehouse, delivery, day(9), NO_DELAY, stop_after=step)
    report = daily.run_daily(warehouse, delivery, day(9), NO_DELAY)

    assert (report.passed, len(report.results)) == (True, 25)
    relations = [*warehouse.tables(), *warehouse.views()]
    assert [relation.name for relation in relations if relation.version() > 1] == [
        INDICATORS_RAW
    ]
    assert published(INDICATORS_RAW, "country_code") == [("AAA",), ("LAG",)]
    assert published("fct_emissions_trend", "co2_yoy_change_pct", "energy_profile") == [
        (None, "fossil_dependent"),
        (0.5, "high_renewable"),
    ]
    assert warehouse.table(AUDIT, CATALOG).exists()


@pytest.mark.parametrize(
    ("load", "attempts"), [("refresh_co2", 3), ("load_indicators", 6)]
)
def test_run_fails_after_load_retries_are_exhausted(
    warehouse, delivery, monkeypatch, load, attempts
):
    calls = []

    def fail(*args):
        calls.append(args)
        raise OSError("storage is away")

    monkeypatch.setattr(daily, load, fail)
    with pytest.raises(OSError, match="storage is away"):
        daily.run_daily(warehouse, delivery, day(9), NO_DELAY)
    assert (len(calls), warehouse.views()) == (attempts, [])


def test_crash_after_append_does_not_duplicate_rows(
    warehouse, load_raw, delivery, published, monkeypatch
):
    load_raw(indicators_raw=[indicator_row("LAG", 2019)])
    original_load = daily.load_indicators

    def load_and_crash(*args):
        original_load(*args)
        monkeypatch.undo()
        raise OSError("lost before the journal was written")

    monkeypatch.setattr(daily, "load_indicators", load_and_crash)
    with pytest.raises(RunStopped):
        daily.run_daily(
            warehouse, delivery, day(9), NO_DELAY, stop_after=daily.LOAD_INDICATORS
        )
    assert published(INDICATORS_RAW, "country_code") == [("AAA",), ("LAG",)]


def test_retry_repairs_catalog_when_only_version_was_committed(
    warehouse, load_raw, delivery, published, monkeypatch
):
    load_raw(indicators_raw=[indicator_row("LAG", 2019)])
    original_define = Table._define
    failures = [OSError("the metastore is away")]

    def fail_once(table, schema, folders):
        if table.name == INDICATORS_RAW and len(folders) > 1 and failures:
            raise failures.pop()
        original_define(table, schema, folders)

    monkeypatch.setattr(Table, "_define", fail_once)
    assert daily.run_daily(warehouse, delivery, day(9), NO_DELAY).passed
    assert not failures
    assert published("stg_indicators", "country_code") == [("AAA",), ("LAG",)]
    assert published("fct_co2_emissions", "reference_year", "energy_profile") == [
        (2020, "fossil_dependent"),
        (2021, "high_renewable"),
    ]


def test_attempts_in_same_daily_interval_share_scheduled_time():
    assert (
        daily.last_scheduled_time(day(3.25))
        == daily.last_scheduled_time(day(4.2))
        == day(3.25)
    )


def test_failed_quality_gate_leaves_published_marts_unchanged(
    warehouse, load_raw, published
):
    load_raw(co2_raw=[co2_row("AAA", 2000, 4)], indicators_raw=[])
    assert build_gated(warehouse, day(1)).passed
    load_raw(co2_raw=[co2_row("AAA", 2000, 5, coal_co2=10)])
    report = build_gated(warehouse, day(2))

    assert [result[:4] for result in report.failed] == [
        ("int_co2_by_source", "fossil_share", "accepted_range", 1)
    ]
    assert report.of("marts").results == []
    assert published("int_co2_by_source", "fossil_share") == [(2,)]
    assert published("fct_co2_emissions", "co2_mt", "updated_at") == [(4, day(1))]


def test_ungated_dev_run_builds_all_models_in_dev_only(
    spark, warehouse, load_raw, delivery
):
    load_raw(indicators_raw=[indicator_row("AAA", 2020, 101)])
    report = daily.run_ungated(warehouse, delivery, day(9))
    assert (len(report.failed), len(report.results)) == (1, 25)
    prod = Warehouse(spark, warehouse.root.path, PROD, warehouse.suffix)
    assert {relation.namespace for relation in [*prod.tables(), *prod.views()]} == {RAW}


def test_quarantine_records_reason_for_each_row(warehouse, load_raw, published):
    load_raw(
        co2_raw=[
            *[co2_row("AAA", 2000, 1)] * 2,
            co2_row("AAA", 2000, -1, _ingested_at=day(1)),
            *(co2_row("BBB", 2000, co2) for co2 in (1, 2)),
            co2_row("CCC", 2000, 1, gas_co2=2),
        ],
        indicators_raw=[
            indicator_row("AAA", 2000, 60, load=1),
            indicator_row("AAA", 2000, 30, load=2),
            indicator_row("AAA", None),
        ],
    )
    assert build_with_quarantine(warehouse, day(9)).passed

    def get_quarantined_rows(model: str) -> list[tuple]:
        df = warehouse.table(AUDIT, f"{model}_quarantined").read()
        return collect_sorted_rows(df, "source", "country_code", "reason")

    assert published("fct_co2_emissions", "co2_mt", "energy_profile") == [
        (1, "transitioning")
    ]
    assert get_quarantined_rows("stg_co2") == [
        ("co2_raw", "AAA", "accepted_range:co2_mt"),
        *[("co2_raw", "BBB", "conflicting")] * 2,
        ("co2_raw", "CCC", "accepted_range:fossil_share"),
    ]
    assert get_quarantined_rows("stg_indicators") == [
        ("indicators_raw", "AAA", "not_null:reference_year"),
        ("indicators_raw", "AAA", "superseded"),
    ]


def test_rebuild_after_quarantine_validates_new_load(warehouse, load_raw, published):
    load_raw(co2_raw=[co2_row("AAA", 2000, 1)], indicators_raw=[])
    build_with_quarantine(warehouse, day(1))
    load_raw(co2_raw=[co2_row("AAA", 2000, 7), co2_row("BAD", 2000, -1)])
    build_models(warehouse, day(2), "fct_co2_emissions")
    assert published("fct_co2_emissions", "co2_mt", "updated_at") == [(7, day(2))]

    build_models(warehouse, day(3), "staging")
    load_raw(co2_raw=[co2_row("BAD", 2000, -2)])
    build_models(warehouse, day(3), "int_co2_by_source")
    assert published("int_co2_by_source", "co2_mt") == [(-2,)]


def test_refresh_rewrites_only_files_with_revised_countries(
    warehouse, frame, load_raw, published
):
    rows = [co2_row(f"{n:03}", year) for n in range(100) for year in (2000, 2001)]
    load_raw(indicators_raw=[])
    warehouse.table(RAW, "co2_raw").replace(
        frame("co2_raw", rows).repartition(4, "iso_code")
    )
    build_models(warehouse, day(1), "+fct_emissions_trend")
    names = ("co2_raw", "fct_co2_emissions", "fct_emissions_trend")
    tables = [graph.relation(warehouse, name) for name in names]
    files_before = [set(table.read().inputFiles()) for table in tables]

    feed = [
        revision(year, 1, co2_row("000", year), withdrawn=True) for year in (2000, 2001)
    ]
    refresh_revised_countries(warehouse, frame(CO2_REVISIONS, feed), day(2))
    for table, files in zip(tables, files_before, strict=True):
        assert len(files) > 2
        assert len(files - set(table.read().inputFiles())) == 1
        assert (
            table.read().count() == warehouse.spark.table(table.sql_name).count() == 198
        )
    assert ("000",) not in published("fct_emissions_trend", "country_code")
    assert len(warehouse.unused_folders()) == 3


def test_refresh_recomputes_only_revised_countries(
    warehouse, frame, load_raw, published
):
    keys = (("AAA", 2000), ("AAA", 2001), ("BBB", 2000), ("CCC", 2000))
    load_raw(co2_raw=[co2_row(*key, 10) for key in keys], indicators_raw=[])
    build_models(warehouse, day(1), "+fct_emissions_trend")
    feed = [
        revision(1, 1, co2_row("AAA", 2000, 4)),
        revision(2, 1, co2_row("CCC", 2000), True),
    ]
    for _ in range(2):
        refresh_revised_countries(warehouse, frame(CO2_REVISIONS, feed), day(2))
        assert published(
            "fct_co2_emissions", "country_code", "co2_mt", "updated_at"
        ) == [
            ("AAA", 4, day(2)),
            ("AAA", 10, day(2)),
            ("BBB", 10, day(1)),
        ]
        trend_columns = ("country_code", "co2_yoy_change_mt", "updated_at")
        assert published("fct_emissions_trend", *trend_columns) == [
            ("AAA", None, day(2)),
            ("AAA", 6, day(2)),
            ("BBB", None, day(1)),
        ]


def test_refresh_writes_each_row_once_in_sorted_order(
    warehouse, frame, load_raw, monkeypatch
):
    keys = [(f"{n:03}", year) for n in range(40) for year in (2000, 2001)]
    load_raw(co2_raw=[co2_row(*key) for key in keys], indicators_raw=[])
    build_models(warehouse, day(1), "+fct_emissions_trend")
    feed = [revision(n, 1, co2_row(*key, 4)) for n, key in enumerate(keys[::4])]
    original_write = DataFrameWriter.parquet
    file_keys = []

    def write_and_capture_keys(writer, path, **options):
        original_write(writer, path, **options)
        for part in map(
            pq.read_table, Path(path.removeprefix("file:")).glob("*.parquet")
        ):
            if "emission_id" in part.column_names:
                file_keys.append(
                    [tuple(row.values()) for row in part.select(GRAIN).to_pylist()]
                )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture_keys)
    refresh_revised_countries(warehouse, frame(CO2_REVISIONS, feed), day(2))
    assert sorted(chain(*file_keys)) == sorted(2 * keys)
    assert all(rows == sorted(rows) for rows in file_keys)


def test_refresh_matches_rebuild_on_edge_cases_and_empty_feeds(
    warehouse, frame, load_raw
):
    keys = [
        (None, 2000),
        ("AAA", None),
        ("", 2000),
        *[("AAA", 2001), ("BBB", 2000)] * 2,
    ]
    load_raw(
        co2_raw=[co2_row(*key) for key in keys],
        indicators_raw=[indicator_row(*key, 60) for key in keys],
    )
    build_models(warehouse, day(1), "+fct_emissions_trend")
    feed = [
        *[revision(1, 1, co2_row("AAA", 2000, 0, country=None))] * 2,
        revision(2, 1, co2_row("", 2000, None)),
        revision(3, 1, co2_row(None, 2000)),
        revision(4, 1, co2_row("BBB", None), withdrawn=True),
        revision(5, 1, co2_row("NEW", 2000)),
    ]
    for revisions in ([], feed):
        refresh_revised_countries(warehouse, frame(CO2_REVISIONS, revisions), day(1))
    names = ("fct_co2_emissions", "fct_emissions_trend")
    tables = [graph.relation(warehouse, name) for name in names]
    refreshed = [
        collect_sorted_rows(warehouse.spark.table(table.sql_name)) for table in tables
    ]

    build_models(warehouse, day(1), *names)
    assert refreshed == [collect_sorted_rows(table.read()) for table in tables]
    # Two keys are new, and each duplicate key joins four profile rows to two emissions rows.
    assert list(map(len, refreshed)) == [18, 18]


def test_catalog_describes_every_column_and_its_lineage(spark, land):
    entries = catalog_and_lineage(
        spark, land(co2_raw=[co2_row("AAA", 2000)] * 2)
    ).collect()
    assert {entry.relation for entry in entries} == {*graph.SOURCES, *graph.MODELS}
    assert all(entry.description and entry.column_description for entry in entries)
    key = next(entry for entry in entries if entry.relation == "fct_co2_emissions")
    assert (key.column_name, key.checks, key.row_count) == (
        "emission_id",
        "unique, not_null",
        4,
    )
    assert key.reads == "int_countries_profile, int_co2_by_source"
    assert key.read_by == "fct_emissions_trend, fct_country_ranking"


def test_fact_table_is_counted_only_if_written_by_previous_build(
    spark, warehouse, load_raw, published, monkeypatch
):
    load_raw(
        co2_raw=[co2_row("AAA", 2000, 4), co2_row("AAA", 2001, 6)], indicators_raw=[]
    )
    dataframe_cls = type(spark.range(0))
    count_spy = Mock(wraps=dataframe_cls.count)
    monkeypatch.setattr(dataframe_cls, "count", lambda df: count_spy(df))
    downstream = ("fct_emissions_trend", "fct_country_ranking")

    for selectors, expected_calls in (
        ([f"+{name}" for name in downstream], 0),
        (downstream, 2),
    ):
        build_models(warehouse, day(1), *selectors)
        assert count_spy.call_count == expected_calls
        assert published("fct_emissions_trend", "co2_yoy_change_mt") == [(None,), (2,)]
        assert published("fct_country_ranking", "co2_rank") == [(1,), (1,)]


def test_profile_counts_by_energy_class_do_not_explode_duplicates(warehouse, load_raw):
    edge_case_keys = [(None, 2000), ("AAA", None), ("", 2001)]
    load_raw(
        co2_raw=[
            *(
                co2_row(*key)
                for key in [
                    *edge_case_keys,
                    ("AAA", 2000),
                    ("AAA", 2000),
                    ("BBB", 2002),
                ]
            ),
            co2_row("CCC", 2000, population=None),
        ],
        indicators_raw=[
            *(indicator_row(*key, 30) for key in edge_case_keys),
            *(indicator_row("AAA", 2000, share) for share in (60, 60, 70, None)),
        ],
    )
    name = "int_countries_profile"
    build_models(warehouse, day(1), f"+{name}")
    counts_df = summaries.count_by_energy_class(warehouse, [name], "rows").drop("model")
    grouped = (
        graph.relation(warehouse, name)
        .read()
        .groupBy("reference_year", "energy_profile")
    )
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(grouped.count())
    assert collect_sorted_rows(counts_df) == [
        (2000, "fossil_dependent", 2),
        (2000, "high_renewable", 6),
        (2001, "transitioning", 1),
        (2002, "fossil_dependent", 1),
    ]
    assert "Generate" not in get_physical_plan(counts_df)


def test_targets_are_compared_as_multisets(spark, warehouse):
    values_by_target = {
        warehouse.beside(
            PROD
        ): "('SWP', 1, 2), ('SWP', 2, 1), ('TWO', 1, NULL), ('OLD', 1, 1)",
        warehouse: "('SWP', 1, 1), ('SWP', 2, 2), ('TWO', 1, NULL), ('TWO', 1, NULL)",
    }
    for target, rows in values_by_target.items():
        query = f"SELECT *, 2000L AS reference_year FROM VALUES {rows} AS rows(country_code, b, a)"
        for mart in graph.select("marts"):
            mart.relation(target).replace(
                spark.sql(query).limit(9 * (mart.name == "dim_country"))
            )
    assert collect_sorted_rows(
        compare_targets(warehouse).read().drop("mart", "reference_year")
    ) == [
        ("OLD", "removed", 1, 0, 1, 0, None),
        ("SWP", "changed", 2, 2, 2, 2, ""),
        ("TWO", "changed", 1, 2, 0, 1, "a,b,country_key,profile_year"),
    ]
    unmatched_df = (
        warehouse.table(AUDIT, LEFT_OVER_ROWS).read().filter("country_code = 'TWO'")
    )
    assert collect_sorted_rows(unmatched_df) == [
        ("dim_country", "dev", 1, "TWO", 1, None, 2000)
    ]


@pytest.mark.parametrize("crowd", [4, 6_000])
def test_detects_changed_columns_for_regular_and_hot_keys(spark, crowd):
    original_df = spark.range(crowd).selectExpr(
        "explode(array('SAME', 'SWAP', 'EDIT', 'VOID')) AS country_code",
        "IF(id < 2, 2000L, 2001L) AS reference_year",
        "double(id) AS b",
        "id AS a",
    )
    revised_df = original_df.selectExpr(
        "country_code",
        "reference_year",
        "CASE country_code WHEN 'EDIT' THEN b + 0.5 WHEN 'VOID' THEN NULL ELSE b END AS b",
        "CASE country_code WHEN 'EDIT' THEN a - a % 2 WHEN 'SWAP' THEN a ^ 1 ELSE a END AS a",
    )
    diff_df = materialize(comparison._diff_rows(original_df, revised_df))
    assert diff_df.filter(
        "size(_unpaired) > 4 OR _is_whole AND country_code = 'SAME'"
    ).isEmpty()
    keys_df = comparison._summarize_differing_keys("fct_co2_emissions", diff_df)
    assert collect_sorted_rows(
        keys_df, "country_code", "reference_year", "prod_only", "changed_columns"
    ) == [
        (code, year, size, columns)
        for code, columns in (("EDIT", "a,b"), ("SWAP", ""), ("VOID", "b"))
        for year, size in ((2000, 2), (2001, crowd - 2))
    ]


def test_invalid_surrogate_keys_are_compared_and_preserved(spark):
    keys_df = spark.range(4).selectExpr("'AAA' AS country_code", "id AS reference_year")
    prod_df = keys_df.selectExpr("*", f"{EMISSION_ID} AS emission_id")
    invalid_id_expr = (
        f"CASE reference_year WHEN 0 THEN NULL WHEN 1 THEN '' ELSE {EMISSION_ID} END"
    )
    diff_df = comparison._diff_rows(
        prod_df, keys_df.selectExpr("*", f"{invalid_id_expr} AS emission_id")
    )
    assert collect_sorted_rows(
        comparison._get_unmatched_rows("fact", diff_df), "side", "emission_id"
    ) == [
        ("dev", None),
        ("dev", ""),
        *(
            ("prod", key)
            for (key,) in collect_sorted_rows(
                prod_df.filter("reference_year < 2"), "emission_id"
            )
        ),
    ]


def test_only_files_with_hot_keys_are_rescanned(spark, setting):
    setting("spark.sql.maxMetadataStringLength", 1000)

    def get_diff_plan(hot_row_count: int) -> str:
        code_expr = f"IF(id < {hot_row_count}, 'HOT', string(id)) AS country_code"
        df = materialize(
            spark.range(5_000).selectExpr(code_expr, "2000L AS reference_year", "id")
        )
        return get_physical_plan(comparison._diff_rows(df, df))

    assert get_diff_plan(hot_row_count=0).count("reference_year:bigint,id:bigint") == 2
    assert get_diff_plan(hot_row_count=3_000).count("EqualTo(country_code,HOT)") == 2


@pytest.mark.parametrize("max_listed", [1, 1_000], ids=["joined", "listed"])
def test_diff_preserves_rows_of_hot_keys_with_nulls(spark, monkeypatch, max_listed):
    monkeypatch.setattr(comparison, "MAX_LISTED_KEYS", max_listed)
    keys = [(None, None), (None, 2000), ("", 2001), ("O'H", None)]
    dev_df = spark.createDataFrame(keys, "country_code STRING, reference_year BIGINT")
    # This key is not hot, although its country code and year each appear in a hot key.
    regular_key_df = spark.createDataFrame([("O'H", 2000)], dev_df.schema)
    prod_df = dev_df.crossJoin(spark.range(3_000)).drop("id").union(regular_key_df)
    unmatched_df = comparison._get_unmatched_rows(
        "fact", comparison._diff_rows(materialize(prod_df), dev_df)
    )
    assert collect_sorted_rows(unmatched_df, *dev_df.columns, "copies") == [
        *((*key, 2_999) for key in keys),
        ("O'H", 2000, 1),
    ]


def test_marts_reuse_fact_sample_unless_fact_is_newer(
    spark, warehouse, monkeypatch, caplog
):
    df = spark.sql("SELECT 'AAA' AS country_code, 2000L AS reference_year, 1 AS figure")
    for target in (warehouse.beside(PROD), warehouse):
        for mart in graph.select("marts"):
            mart.relation(target).replace(df)
    broadcast_spy = Mock(wraps=comparison.broadcast_if_small)
    monkeypatch.setattr(comparison, "broadcast_if_small", broadcast_spy)
    caplog.set_level("INFO", comparison.log.name)

    assert compare_targets(warehouse).read().isEmpty()
    assert (broadcast_spy.call_count, caplog.messages) == (2, [])

    broadcast_spy.reset_mock()
    graph.relation(warehouse, "fct_co2_emissions").replace(df.replace("AAA", "BBB"))
    compare_targets(warehouse)
    assert broadcast_spy.call_count == 4
    assert caplog.messages == [
        f"fct_co2_emissions: 1 keys {kind}" for kind in ("added", "removed")
    ]
