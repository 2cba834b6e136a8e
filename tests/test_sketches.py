"""Tests that approximate queries match the exact results within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from carbonpanel.analytics import queries, sketches
from tests.comparing import run_reference_query, collect_sorted_rows
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request, sample_dir, land) -> str:
    if request.param == "sample":
        return sample_dir("0.1")
    return (
        land(**generate_edge_case_tables(seed=3)) if request.param == "odd" else land()
    )


@pytest.fixture
def years(folder) -> pd.DataFrame:
    years = run_reference_query("country_years", folder).to_pandas()
    return years.assign(per_capita=years.co2 / years.population)


@pytest.fixture
def small_bundles(monkeypatch):
    monkeypatch.setattr(sketches, "_BUNDLE", "spark_partition_id() DIV 2 AS bundle")


def test_quantiles_are_within_rank_error_bound(spark, folder, years):
    periods = {str(year): rows for year, rows in years.groupby("reference_year")}
    periods |= {"all": years} if len(years) else {}
    quantiles = collect_sorted_rows(queries.approx_per_capita_quantiles(spark, folder))
    assert len(quantiles) == len(periods) * len(sketches.PERCENTILES)
    for period, percentile, count, value in quantiles:
        ranks = 1 + np.flatnonzero(np.sort(periods[period].per_capita * 1e6) == value)
        assert count == len(periods[period])
        assert abs(ranks - count * percentile / 100).min() <= 0.001 * count + 1


def test_percentile_ranks_are_within_tolerance_and_preserve_order(spark, folder, years):
    rankings = queries.approx_country_ranking(spark, folder).toArrow().to_pandas()
    merged = years.merge(
        rankings, on=["country_code", "reference_year"], validate="1:1"
    )
    assert len(merged) == len(years) == len(rankings)
    for _, rows in merged.groupby("reference_year"):
        assert (rows.countries == len(rows)).all()
        for measure in ("co2", "per_capita"):
            exact = (rows[measure].rank(method="min", ascending=False) - 1) / len(rows)
            estimate = rows[f"{measure}_standing"]
            assert (estimate - exact).abs().max() <= 0.003
            assert estimate.between(0, 1).all()
            assert estimate[exact.sort_values().index].is_monotonic_increasing


def test_daily_coverage_approximates_distinct_counts(spark, folder):
    records = run_reference_query("usable_records", folder).to_pandas()
    days = records.fetched_at.dt.floor("D")
    observations = records[["indicator_code", "country_code", "year"]]
    coverage = collect_sorted_rows(queries.approx_daily_coverage(spark, folder))
    assert [row[:2] for row in coverage] == sorted(days.value_counts().items())
    for day_start, _, *estimates in coverage:
        day_mask = days == day_start
        cumulative_mask = days <= day_start
        subsets = (
            records.country_code[day_mask],
            observations[day_mask],
            observations[cumulative_mask],
        )
        assert estimates == pytest.approx(
            [len(subset.drop_duplicates()) for subset in subsets], rel=0.03
        )


@pytest.mark.usefixtures("small_bundles")
def test_coverage_beyond_sketch_capacity_ignores_duplicates(spark):
    df = spark.range(600_000).selectExpr(
        "id AS record_id",
        "named_struct('id', 'EG.FEC.RNEW.ZS') AS indicator",
        "named_struct('value', 'Land') AS country",
        "lpad(id % 1000, 3, '0') AS countryiso3code",
        "CAST(1000 + id DIV 1000 AS STRING) AS date",
        "1D AS value",
        "timestamp_seconds(id % 2 * 86400) AS fetched_at",
    )
    baseline = collect_sorted_rows(sketches.estimate_daily_coverage(df).drop("records"))
    with_duplicates = collect_sorted_rows(
        sketches.estimate_daily_coverage(df.union(df).repartition(5)).drop("records")
    )
    assert baseline == with_duplicates
    assert baseline[-1][1:] == pytest.approx((500, 300_000, 600_000), rel=0.03)


def test_finds_most_reloaded_codes(spark, folder):
    counts = (
        run_reference_query("stg_indicators", folder)
        .to_pandas()
        .country_code.value_counts()
    )
    frequent_codes = collect_sorted_rows(queries.approx_most_reloaded(spark, folder))
    assert {code for code, *_ in frequent_codes} >= set(
        counts.index[counts >= 0.01 * counts.sum()]
    )
    for code, estimate, total in frequent_codes:
        assert total == counts.sum()
        assert counts[code] >= 0.009 * total
        assert abs(estimate - counts[code]) <= 0.001 * total


@pytest.mark.usefixtures("small_bundles")
def test_finds_frequent_codes_when_cardinality_exceeds_sketch_capacity(spark):
    code = """CASE WHEN id % 1000 < 333 THEN 'third'
                   WHEN id % 1000 < 343 THEN 'just enough'
                   WHEN id % 1000 < 351 THEN 'too few'
                   ELSE CAST(id AS STRING) END AS country_code"""
    frequent_codes_df = sketches.find_frequent_codes(
        spark.range(1_000_000).selectExpr(code)
    )
    estimates = dict(
        collect_sorted_rows(frequent_codes_df, "country_code", "estimated_rows")
    )
    assert estimates == pytest.approx(
        {"third": 333_000, "just enough": 10_000}, abs=1000
    )
