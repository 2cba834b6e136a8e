"""Tests for the models and their data quality checks, using hand-computed expected results."""

from __future__ import annotations

import hashlib
from dataclasses import replace
from datetime import timedelta
from itertools import pairwise

import pandas as pd
import pytest
from pyspark.sql import functions as F

from carbonpanel.functions.rules import surrogate_key
from carbonpanel.ingest.landed import register_raw_tables
from carbonpanel.models import graph
from carbonpanel.models.definition import GRAIN
from carbonpanel.models.marts import country_ranking, compute_emissions_trend
from carbonpanel.operators.bounded import create_small_df
from carbonpanel.operators.slicing import HOT_GROUP_ROWS
from carbonpanel.plans.build import build_models
from carbonpanel.quality.checks import AcceptedRange, NotNull, Unique, evaluate_checks
from carbonpanel.quality.freshness import check_source_freshness
from carbonpanel.quality.queries import mart_checks
from carbonpanel.sources.tables import CO2_RAW, INDICATORS_RAW
from carbonpanel.storage.scratch import materialize
from tests.builders import co2_row, day, indicator_row
from tests.comparing import get_physical_plan, collect_sorted_rows


@pytest.fixture
def model(frame):
    def build_model_df(
        name: str, co2_rows: list[dict], indicator_rows: list[dict] = ()
    ):
        raw_dfs = frame(CO2_RAW, co2_rows), frame(INDICATORS_RAW, list(indicator_rows))
        return graph.ModelFrames(*raw_dfs, day(9)).rows(name)

    return build_model_df


def test_staging_keeps_countries_from_1990(model):
    codes = (None, "", "OWID", "OWIDX", "OWID_WRL", "owid_wrl")
    rows = [co2_row(code, 1990) for code in codes] + [
        co2_row("AAA", 1989),
        co2_row("AAA", None),
    ]
    assert collect_sorted_rows(model("stg_co2", rows), "country_code") == [
        ("",),
        ("OWID",),
        ("owid_wrl",),
    ]


def test_null_fuels_and_consumption_coalesce_to_zero(model):
    rows = [
        co2_row("AAA", 2000, 4, oil_co2=1, gas_co2=2, population=None),
        co2_row("BBB", 2000, 0, coal_co2=1, consumption_co2=3),
        co2_row("CCC", 2000, None),
    ]
    columns = (
        "coal_share",
        "oil_share",
        "fossil_co2_mt",
        "fossil_share",
        "emissions_trade_gap_mt",
    )
    assert collect_sorted_rows(
        model("int_co2_by_source", rows), "country_code", *columns
    ) == [
        ("AAA", None, 0.25, 3, 0.75, -4),
        ("BBB", None, None, 1, None, 3),
    ]


def test_energy_profile_thresholds_are_inclusive_at_20_and_50(model):
    shares = {2000: 50, 2001: 49.9, 2002: 20, 2003: 19.9, 2004: None}
    co2_rows = [co2_row("AAA", year) for year in range(2000, 2006)]
    co2_rows.append(co2_row("BBB", 2000, population=0))
    indicator_rows = [
        indicator_row("AAA", year, share) for year, share in shares.items()
    ]
    indicator_rows.append(indicator_row("WLD", 2000, 50))
    profile_df = model("int_countries_profile", co2_rows, indicator_rows)
    assert [
        label
        for _, label in collect_sorted_rows(
            profile_df, "reference_year", "energy_profile"
        )
    ] == [
        "high_renewable",
        *["transitioning"] * 2,
        *["fossil_dependent"] * 3,
    ]


def test_duplicate_keys_fan_out_in_fact_table(model):
    co2_rows = [
        co2_row("ÅÄÖ", 2000, 1, population=10),
        co2_row("ÅÄÖ", 2000, 2, population=20),
    ]
    fact_df = model("fct_co2_emissions", co2_rows, [indicator_row("ÅÄÖ", 2000)] * 3)
    expected_key = hashlib.md5("ÅÄÖ-2000".encode()).hexdigest()
    assert collect_sorted_rows(
        fact_df, "emission_id", "population", "co2_mt", "updated_at"
    ) == sorted(
        [
            (expected_key, population, co2, day(9))
            for population in (10, 20)
            for co2 in (1, 2)
        ]
        * 3
    )


def test_surrogate_key_distinguishes_null_positions(spark):
    rows = [("a", None), (None, "a"), ("a", ""), (None, None)]
    df = create_small_df(spark, rows, "x STRING, y STRING")
    assert df.selectExpr(surrogate_key("x", "y")).dropna().distinct().count() == 4


def test_trend_uses_previous_row_across_year_gaps(model):
    rows = [
        co2_row("AAA", year, co2) for year, co2 in ((2000, 4), (2003, 0), (2004, 5))
    ]
    trend_df = model("fct_emissions_trend", [*rows, co2_row("BBB", 2005)])
    assert collect_sorted_rows(
        trend_df, "reference_year", "co2_yoy_change_mt", "co2_yoy_change_pct"
    ) == [
        (2000, None, None),
        (2003, -4, -1),
        (2004, 5, None),
        (2005, None, None),
    ]


def test_ties_share_rank_and_nulls_rank_last(model):
    rows = [
        co2_row("AAA", 2000, 8, population=4, coal_co2=2),
        co2_row("BBB", 2000, 8, population=2),
        co2_row("CCC", 2000, 0, coal_co2=9),
        co2_row("DDD", 2001, 1),
    ]
    rank_columns = ("co2_rank", "co2_per_capita_rank", "fossil_rank")
    assert collect_sorted_rows(
        model("fct_country_ranking", rows), "country_code", *rank_columns
    ) == [
        ("AAA", 1, 2, 1),
        ("BBB", 1, 1, 2),
        ("CCC", 3, 3, 3),
        ("DDD", 1, 1, 1),
    ]


def test_dim_country_uses_latest_year_with_population_and_latest_load(model):
    co2_rows = [
        co2_row("AAA", 2000, gdp=5),
        co2_row("AAA", 2001, None),
        co2_row("AAA", 2002, population=0),
    ]
    indicator_rows = [
        indicator_row("AAA", 2001, 90, load=1),
        indicator_row("AAA", 2001, 30, load=2),
    ]
    dimension_df = model("dim_country", co2_rows, indicator_rows)
    columns = ("profile_year", "gdp_usd", "energy_profile")
    assert collect_sorted_rows(dimension_df, *columns) == [
        (2001, None, "transitioning")
    ]


def get_key_ranges(files: list[str], columns: list[str]) -> list[tuple]:
    """Assert each file is sorted and return the sorted (min, max) keys of non-empty files."""
    keys_by_file = [
        list(pd.read_parquet(path, columns=columns).itertuples(index=False))
        for path in files
    ]
    assert all(keys == sorted(keys) for keys in keys_by_file)
    return sorted((keys[0], keys[-1]) for keys in keys_by_file if keys)


def test_fact_and_trend_file_key_ranges_overlap_only_at_boundaries(
    warehouse, sample_dir
):
    register_raw_tables(warehouse, sample_dir("0.1"), *graph.SOURCES)
    build_models(warehouse, day(9), "+fct_emissions_trend")
    for name in ("fct_co2_emissions", "fct_emissions_trend"):
        ranges = get_key_ranges(
            graph.relation(warehouse, name).read().inputFiles(), GRAIN
        )
        assert len(ranges) > 1
        assert all(
            prev_max <= next_min for (_, prev_max), (next_min, _) in pairwise(ranges)
        )


def test_staging_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, setting
):
    setting("spark.sql.maxMetadataStringLength", 1000)
    by_source_df = graph.load_model_frames(spark, sample_dir("0.001")).rows(
        "int_co2_by_source"
    )
    plan = get_physical_plan(by_source_df.select("oil_share"))
    assert "GreaterThanOrEqual(year,1990)" in plan
    assert (
        "ReadSchema: struct<iso_code:string,year:bigint,co2:double,oil_co2:double>"
        in plan
    )


def test_three_rankings_share_one_shuffle(spark, sample_dir):
    ranking_df = graph.load_model_frames(spark, sample_dir("0.001")).rows(
        "fct_country_ranking"
    )
    assert get_physical_plan(ranking_df).count("Exchange") == 1


@pytest.mark.parametrize(
    ("co2", "loads", "rows"),
    [
        pytest.param([10], [n % 97 for n in range(20_000)], 20_000, id="reloaded"),
        pytest.param([10] * 200, [], 40_000, id="copied"),
        pytest.param(range(150), [1, 60], 45_000, id="conflicting"),
    ],
)
def test_hot_key_is_split_across_adjacent_fact_files(
    warehouse, load_raw, co2, loads, rows
):
    other_rows = [
        co2_row(f"{letter}{n:02}", 2000) for letter in "AZ" for n in range(50)
    ]
    load_raw(
        co2_raw=[
            *other_rows,
            *(co2_row("HOT", 2000, value, gdp=value) for value in co2),
        ],
        indicators_raw=[indicator_row("HOT", 2000, share) for share in loads],
    )
    build_models(warehouse, day(9), "+fct_co2_emissions")
    fact_df = graph.relation(warehouse, "fct_co2_emissions").read()
    sizes = [
        size
        for (size,) in collect_sorted_rows(
            fact_df.groupBy("_metadata.file_name").count(), "count"
        )
    ]
    assert sum(sizes) == rows + len(other_rows)
    assert max(sizes) < rows / 2
    ranges = get_key_ranges(fact_df.inputFiles(), GRAIN)
    assert all(
        prev_max <= next_min for (_, prev_max), (next_min, _) in pairwise(ranges)
    )


def test_trend_repartitions_duplicates_from_single_file(model, setting):
    setting(HOT_GROUP_ROWS, 500)
    fact_df = model("fct_co2_emissions", [co2_row("HOT", 2000)] * 60)
    trend_df = compute_emissions_trend(materialize(fact_df.coalesce(1)))
    assert collect_sorted_rows(trend_df.groupBy("co2_yoy_change_mt").count()) == [
        (None, 1),
        (0, 3_599),
    ]
    sizes = collect_sorted_rows(
        materialize(trend_df).groupBy("_metadata.file_name").count(), "count"
    )
    assert max(sizes) < (1_800,)


def test_profile_scans_each_source_once_and_repartitions_duplicates(spark, land):
    duplicates = [indicator_row("AAA", 2000, 60)] * 20_000
    data_dir = land(
        co2_raw=[co2_row("AAA", 2000), co2_row("BBB", 2000)], indicators_raw=duplicates
    )
    profile_df = graph.load_model_frames(spark, data_dir).rows("int_countries_profile")
    assert get_physical_plan(profile_df).count("FileScan") == 2
    sizes = [
        size
        for (size,) in collect_sorted_rows(
            profile_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert sum(sizes) == 20_001
    assert max(sizes) < 20_000 / 3


@pytest.mark.parametrize("name", ["fct_emissions_trend", "fct_country_ranking"])
def test_null_country_code_in_trend_or_ranking_fails_mart_check(
    spark, land, monkeypatch, name
):
    original_model = graph.MODELS[name]

    def compute_with_null_codes(*inputs):
        return original_model.compute(*inputs).withColumn(
            "country_code", F.lit(None).cast("string")
        )

    monkeypatch.setitem(
        graph.MODELS, name, replace(original_model, compute=compute_with_null_codes)
    )
    results_df = mart_checks(spark, land(co2_raw=[co2_row("AAA", 2000)]))
    assert collect_sorted_rows(results_df.where("NOT passed")) == [
        (name, "country_code", "not_null", 1, False)
    ]


def test_checks_count_failing_rows_but_unique_counts_duplicated_values(spark):
    rows = [
        ("a", -0.1),
        ("a", 0),
        ("a", 100),
        ("b", 100.1),
        ("b", 0),
        (None, None),
        (None, None),
    ]
    df = create_small_df(spark, rows, "key STRING, share DOUBLE")
    checks = [
        NotNull("key"),
        Unique("key"),
        AcceptedRange("share", 0, 100),
        Unique("share"),
    ]
    assert collect_sorted_rows(
        evaluate_checks("model", df, checks).drop("model", "passed")
    ) == [
        ("key", "not_null", 2, 7),
        ("key", "unique", 2, 7),
        ("share", "accepted_range", 2, 7),
        ("share", "unique", 1, 7),
    ]
    assert (
        collect_sorted_rows(evaluate_checks("model", df.limit(0), checks), "passed")
        == [(True,)] * 4
    )


@pytest.mark.parametrize(
    ("hours", "microseconds", "status"),
    [
        (-1, 0, "pass"),
        (24, 0, "pass"),
        (24, 1, "warn"),
        (48, 0, "warn"),
        (48, 1, "error"),
    ],
)
def test_source_is_stale_only_above_freshness_threshold(
    frame, hours, microseconds, status
):
    sources = {
        CO2_RAW: frame(CO2_RAW, [co2_row("AAA", 2000)]),
        INDICATORS_RAW: frame(INDICATORS_RAW, []),
    }
    freshness_df = check_source_freshness(
        sources, day(0) + timedelta(hours=hours, microseconds=microseconds)
    )
    assert collect_sorted_rows(freshness_df, "source_table", "status") == [
        (CO2_RAW, status),
        (INDICATORS_RAW, "error"),
    ]


def test_models_are_grouped_by_layer_in_dependency_order():
    assert [
        [model.name for model in level]
        for level in graph.group_by_dependency_level(graph.select())
    ] == [
        ["stg_co2", "stg_indicators"],
        ["int_co2_by_source", "int_countries_profile"],
        ["fct_co2_emissions"],
        ["fct_emissions_trend", "fct_country_ranking", "dim_country"],
    ]


def test_selectors_resolve_layers_models_ancestors_and_descendants():
    def select_names(*selectors: str) -> list[str]:
        return [model.name for model in graph.select(*selectors)]

    assert select_names("dim_country", "staging") == [
        "stg_co2",
        "stg_indicators",
        "dim_country",
    ]
    assert select_names("+int_co2_by_source") == ["stg_co2", "int_co2_by_source"]
    assert select_names("fct_co2_emissions+") == [
        name for name in select_names("marts") if name != "dim_country"
    ]
    assert select_names("int_countries_profile+") == [
        "int_countries_profile",
        *select_names("marts"),
    ]
    assert select_names("+marts") == select_names()
    with pytest.raises(ValueError, match="'mart' is none of"):
        select_names("mart")


def test_ranking_distributes_single_partition_duplicates_across_tasks(spark):
    df = spark.range(0, 200_010, numPartitions=1).selectExpr(
        "IF(id < 10, 'TOP', 'HOT') AS country_code",
        "'Land' AS country_name",
        "2000L AS reference_year",
        "IF(id < 10, 2D, 1D) AS co2_mt",
        "IF(id < 10, 0.1D, 0.9D) AS fossil_share",
        "1D AS gdp_per_capita_usd",
        "1D AS population",
        "'transitioning' AS energy_profile",
    )
    ranked_df = country_ranking(materialize(df), day(0)).withColumn(
        "task", F.spark_partition_id()
    )
    group_columns = ["country_code", "co2_rank", "co2_per_capita_rank", "fossil_rank"]
    counts_pdf = ranked_df.groupBy("task", *group_columns).count().toPandas()
    assert counts_pdf.groupby(group_columns)["count"].sum().to_dict() == {
        ("HOT", 11, 11, 1): 200_000,
        ("TOP", 1, 1, 200_001): 10,
    }
    assert counts_pdf.groupby("task")["count"].sum().max() < 130_000
