"""End-to-end tests for the CLI commands, from argument parsing to exit code."""

from __future__ import annotations

import pytest

from carbonpanel import cli
from carbonpanel.sources.tables import landed_path
from tests.builders import (
    HEADER,
    RENEWABLE,
    body,
    co2_row,
    make_csv_line,
    indicator_row,
    make_line_rows,
    polled,
    record,
    revision,
    make_single_page_fetches,
)
from tests.comparing import collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that uses a fresh warehouse and the test Spark session."""
    monkeypatch.setattr(cli, "open_session", lambda master, settings: spark)
    return lambda *args: cli.main(
        [*map(str, args), "--warehouse", str(tmp_path / "warehouse")]
    )


def test_daily_job_builds_prod_marts_from_source_files(run, tmp_path, capsys, caplog):
    (tmp_path / "co2.csv").write_text(f"{HEADER}\n{make_csv_line('AAA', 2020)}\n")
    (tmp_path / "pages" / RENEWABLE).mkdir(parents=True)
    (tmp_path / "pages" / RENEWABLE / "1.json").write_text(
        body([record("AAA", "2020", 25)])
    )
    file_args = (
        "--csv-files",
        tmp_path / "co2.csv",
        "--page-files",
        tmp_path / "pages",
    )
    daily_args = (
        "daily",
        *file_args,
        "--run-time",
        "2026-03-01T06:00",
        "--retry-pause",
        0,
    )

    assert run(*daily_args, "--stop-after", "check_staging") == 0
    assert run(*daily_args) == 0
    assert caplog.text.count(": 0 failures") == 25
    assert (
        run("sql", "SELECT energy_profile FROM marts.dim_country", "--target", "prod")
        == 0
    )
    assert "transitioning" in capsys.readouterr().out
    assert run("freshness", "--run-time", "2026-03-03T07:00+01:00") == 0
    assert run("freshness", "--run-time", "2026-03-03T07:00") == 1


def test_build_and_check_are_separate_commands(spark, run, land, caplog):
    assert (
        run("adopt", land(co2_raw=[co2_row("AAA", 2000, -1), co2_row("BBB", 2000)]))
        == 0
    )
    assert run("check") == 1
    assert run("build", "staging") == 0
    assert run("check", "stg_indicators") == 0
    assert run("check", "staging", "--store-failures") == 1
    assert "stg_co2.co2_mt accepted_range: 1 failures" in caplog.text
    assert set(
        collect_sorted_rows(spark.table("dev_audit.range_failures"), "country_code")
    ) == {("AAA",)}
    assert run("gated-build") == 1
    assert [run(command) for command in ("quarantine-build", "panel", "catalog")] == [
        0,
        0,
        0,
    ]
    assert collect_sorted_rows(spark.table("dev_marts.dim_country"), "country_key") == [
        ("BBB",)
    ]


def test_load_commands_run_standalone(spark, run, land, capsys):
    input_dir = land(
        co2_csv_lines=make_line_rows([make_csv_line("AAA", 2020, 1)]),
        indicator_pages=make_single_page_fetches(
            {RENEWABLE: [record("AAA", "2020", 25)]}
        ),
        indicator_records=[polled(1, 1, record("BBB", "2020", 5))],
        co2_revisions=[revision(1, 1, co2_row("AAA", 2020, 2))],
    )
    response_args = ("--responses", landed_path(input_dir, "indicator_pages"))
    for command in (
        ("load-co2", "--csv-lines", landed_path(input_dir, "co2_csv_lines")),
        ("load-indicators", *response_args),
        ("load-indicators", *response_args, "--per-country"),
        ("compact",),
        ("backfill", 2019, 2021, *response_args),
        ("upsert", landed_path(input_dir, "indicator_records")),
        ("history", landed_path(input_dir, "co2_revisions")),
        ("merge-revisions", landed_path(input_dir, "co2_revisions")),
        ("stream", "hourly_quality", landed_path(input_dir, "indicator_records")),
        ("unused-folders",),
    ):
        assert run(*command) == 0
    assert collect_sorted_rows(spark.table("raw.co2_raw"), "co2") == [(2,)]
    assert collect_sorted_rows(
        spark.table("raw.indicators_raw"), "renewable_energy_pct"
    ) == [(5,), (25,)]
    assert collect_sorted_rows(spark.table("dev_live.hourly_quality"), "records") == [
        (1,)
    ]
    assert "/data/co2_raw_" in capsys.readouterr().out


@pytest.mark.usefixtures("run")
def test_named_query_writes_parquet_output(spark, land, tmp_path):
    input_dir = land(indicators_raw=[indicator_row("AAA", 2020)])
    output_dir = str(tmp_path / "result")
    assert cli.main(["query", "load_watermark", input_dir, "--output", output_dir]) == 0
    assert collect_sorted_rows(
        spark.read.parquet(output_dir), "load_mode", "from_year"
    ) == [("append", 2021)]


def test_unknown_model_exits_with_usage_error(run, capsys):
    with pytest.raises(SystemExit):
        run("build", "facts")
    assert "'facts' is none of" in capsys.readouterr().err
