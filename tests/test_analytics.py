"""Test the analytics and source audit queries against hand-computed results."""

from __future__ import annotations

import pytest

from carbonpanel.queries import QUERIES
from tests.builders import (
    ACCESS,
    co2_row,
    make_csv_line,
    day,
    indicator_row,
    make_line_rows,
    polled,
    record,
    revision,
)
from tests.comparing import collect_sorted_rows


@pytest.fixture
def ask(spark, land):
    def run_query(
        query_name: str, co2: list[dict], indicators: list[dict] = (), **extra_tables
    ) -> list[tuple]:
        input_dir = land(co2_raw=co2, indicators_raw=list(indicators), **extra_tables)
        return collect_sorted_rows(QUERIES[query_name](spark, input_dir))

    return run_query


def build_co2_series(code: str, co2_by_year: dict[int, float]) -> list[dict]:
    return [co2_row(code, year, co2) for year, co2 in co2_by_year.items()]


def test_top_emitters_include_1990_rank_outside_top_ten(ask):
    baseline_rows = [co2_row(f"{n:03}", 1990, n) for n in range(1, 31)]
    later_rows = [co2_row("002", 2000, 5), co2_row("NEW", 2000, 10)]
    top_emitters = ask("top_emitters_since_1990", baseline_rows + later_rows)
    assert len(top_emitters) == 12
    assert top_emitters[0] == ("002", 2000, 2, 5, 2, 29, 3, 1.5)
    assert top_emitters[-1] == ("NEW", 2000, 1, 10, None, None, None, None)


def test_missing_year_ends_decline_streak(ask):
    rows = build_co2_series(
        "AAA", {2000: 16, 2001: 8, 2002: 6, 2004: 4, 2005: 3, 2006: 6}
    )
    assert ask("yoy_trend_summary", rows) == [("AAA", 4, 1, 3, -0.25, 2)]


def test_gaps_are_reported_and_linearly_interpolated(ask):
    rows = build_co2_series("AAA", {2000: 1, 2003: 7})
    assert ask("series_gaps", rows) == [("AAA", 2001, 2002, 2, 1, 7)]
    filled = [
        (co2, is_filled) for _, _, co2, _, is_filled in ask("emissions_gap_fill", rows)
    ]
    assert filled == [(1, False), (3, True), (5, True), (7, False)]


def test_cumulative_emissions_include_pre_1990_years_and_use_earliest_peak(ask):
    latest = ask(
        "cumulative_emissions", build_co2_series("AAA", {1960: 8, 1996: 8, 2000: 2})
    )[-1]
    assert latest == ("AAA", 2000, 2, 18, 5, 2, 8, 1960, 0.75)


def test_inequality_is_population_weighted(ask):
    rows = [
        co2_row("FEW", 2000, 60, population=20),
        co2_row("ALL", 2000, 40, population=80),
    ]
    assert ask("emissions_inequality", rows) == [
        pytest.approx((2000, 2, 0.4, 0.3, 0.25))
    ]


def test_missing_consumption_affects_only_mart_trade_gap(ask):
    rows = [co2_row("AAA", 2000, 10, consumption_co2=12), co2_row("AAA", 2001, 10)]
    assert ask("trade_gap_by_country", rows) == [
        ("AAA", 1, 1, 10, 12, 2, -8, "net_importer")
    ]


def test_decomposition_attributes_change_to_population_when_other_drivers_are_constant(
    ask,
):
    rows = [co2_row("AAA", 1999 + n, 10 * n, population=n, gdp=5 * n) for n in (1, 2)]
    indicators = [
        indicator_row("AAA", year, energy_use_per_capita_kgoe=3)
        for year in (2000, 2001)
    ]
    (effects,) = ask("emissions_driver_decomposition", rows, indicators)
    assert effects == pytest.approx(("AAA", 2001, 10, 10, 0, 0, 0))


def test_correlation_is_null_for_constant_indicator(ask):
    rows = [
        co2_row(code, 2000, co2) for code, co2 in (("AAA", 1), ("BBB", 2), ("CCC", 4))
    ]
    indicators = [
        indicator_row(row["iso_code"], 2000, electricity_access_pct=0.1) for row in rows
    ]
    assert ask("access_emissions_correlation", rows, indicators) == [
        (2000, 3, None, None, None)
    ]


def test_renewable_share_is_forward_filled_for_five_years(ask):
    rows = build_co2_series("AAA", {1999: 1, 2005: 1, 2006: 1})
    assert ask(
        "energy_profile_carried_forward", rows, [indicator_row("AAA", 2000, 55)]
    ) == [
        ("AAA", 1999, None, None, "unknown"),
        ("AAA", 2005, 2000, 55, "high_renewable"),
        ("AAA", 2006, None, None, "unknown"),
    ]


def test_withdrawal_promotes_lower_ranked_countries(ask):
    rows = [
        co2_row(code, 2000, co2) for code, co2 in (("AAA", 3), ("BBB", 2), ("CCC", 1))
    ]
    pending_revisions = [revision(1, 1, rows[1], withdrawn=True)]
    assert ask("ranking_revision_impact", rows, co2_revisions=pending_revisions) == [
        ("BBB", 2000, 2, None, 2, None, None),
        ("CCC", 2000, 1, 1, 3, 2, 1),
    ]


def test_join_fanout_is_product_of_row_counts_per_key(ask):
    rows = [
        *[co2_row("AAA", 2000)] * 2,
        co2_row("AAA", 2000, None),
        co2_row("BBB", 2000),
    ]
    indicators = [indicator_row("AAA", 2000)] * 5
    assert ask("fact_fanout", rows, indicators) == [("AAA", 2000, 3, 2, 5, 30)]


def test_near_miss_codes_differ_only_in_case_or_whitespace(ask):
    rows = [
        co2_row(code, year) for code in ("AAA", " aaa", "AAB") for year in (2000, 2001)
    ]
    assert ask("code_near_misses", rows, [indicator_row("AAA", 2000)]) == [
        (" aaa", "AAA", 2, 1)
    ]


def test_completeness_is_weighted_by_population_and_emissions(ask):
    rows = [
        co2_row("AAA", 2000, 1, population=3),
        co2_row("BBB", 2000, 1, population=1),
    ]
    coverage = ask("indicator_completeness", rows, [indicator_row("AAA", 2000, 0)])
    assert (2000, "renewable_energy_pct", 2, 1, 0.75, 0.5) in coverage
    assert (2000, "urban_population_pct", 2, 0, 0, 0) in coverage


def test_per_capita_ranking_includes_ties_for_tenth_place(ask):
    emissions = [*range(20, 11, -1), 3, 3, 1]
    rows = [co2_row(f"{n:03}", 2000, co2) for n, co2 in enumerate(emissions)]
    top_emitters = ask("top_per_capita_emitters", [*rows, co2_row("ZZZ", 2001, 0)])
    assert [rank for _, _, rank, *_ in top_emitters] == [*range(1, 11), 10, 1]
    assert top_emitters[0][3:] == pytest.approx((20, 151 / 12, 240 / 151))
    assert top_emitters[-1][3:] == (0, 0, None)


def test_renewable_ranking_uses_latest_share_if_between_0_and_100(ask):
    shares = {"AAA": 100, "BBB": 100, "CCC": 0, "DDD": 100.1, "EEE": None}
    indicators = [
        indicator_row(code, 2000, share, load=1) for code, share in shares.items()
    ]
    indicators += [indicator_row("EEE", 2000, 50), indicator_row("WLD", 2000, 50)]
    assert ask(
        "top_renewable_countries", [co2_row(code, 2000) for code in shares], indicators
    ) == [
        ("AAA", 2000, 1, 100, None, 10, 3),
        ("BBB", 2000, 1, 100, None, 10, 3),
        ("CCC", 2000, 3, 0, None, 10, 3),
    ]


def test_fossil_dependence_ranks_by_latest_year_with_emissions(ask):
    rows = [
        co2_row("AAA", 2000, 2, coal_co2=3),
        co2_row("AAA", 2001, 8, oil_co2=1, gas_co2=3),
        co2_row("AAA", 2002, 0, coal_co2=1),
        co2_row("BBB", 1995, 4, gas_co2=2),
        co2_row("CCC", 2001),
    ]
    assert ask("fossil_dependence", rows) == [
        ("AAA", 2, 2001, 0.7, 1.5, 0.5, 1),
        ("BBB", 1, 1995, 0.5, 0.5, 0.5, 1),
        ("CCC", 1, 2001, 0, 0, 0, 3),
    ]


def test_urbanization_regression_requires_variance_in_x_and_correlation_in_x_and_y(ask):
    points = {
        2000: [(0, 1), (1, 1), (2, 4)],
        2001: [(5, 1), (5, 3)],
        2002: [(1, 7), (3, 7)],
    }
    indicators = [
        indicator_row(
            str(n), year, urban_population_pct=x, energy_use_per_capita_kgoe=y
        )
        for year, pairs in points.items()
        for n, (x, y) in enumerate([*pairs, (9, None)])
    ]
    co2 = [co2_row(row["country_code"], row["year"]) for row in indicators]
    both_varying, constant_x, constant_y = ask(
        "urbanization_energy_relation", co2, indicators
    )
    assert both_varying == pytest.approx((2000, 3, 1, 2, 3**0.5 / 2, 1.5, 0.5))
    assert constant_x == (2001, 2, 5, 2, None, None, None)
    assert constant_y == (2002, 2, 2, 7, None, 0, 7)


def test_spearman_correlation_uses_average_rank_for_ties(ask):
    points = {"AAA": (10, 1), "BBB": (100, 2), "CCC": (100, 2), "DDD": (100, 11)}
    co2 = [co2_row(code, 2000, emissions) for code, (_, emissions) in points.items()]
    indicators = [
        indicator_row(code, 2000, electricity_access_pct=x)
        for code, (x, _) in points.items()
    ]
    # Access ranks are 1, 3, 3, 3; emissions ranks are 1, 2.5, 2.5, 4.
    pearson = 3 / (0.75 * 66) ** 0.5
    spearman = 3 / (3 * 4.5) ** 0.5
    (actual,) = ask("access_emissions_correlation", co2, indicators)
    assert actual == pytest.approx((2000, 4, pearson, pearson, spearman))


def test_outliers_are_scored_against_median_change_per_year(ask):
    rows = [
        *build_co2_series("GAP", {1999: 1, 2001: 900}),
        *build_co2_series("NIL", {2000: 0, 2001: 900}),
    ]
    for n, co2_2001 in enumerate((8, 9, 10, 24)):
        rows += build_co2_series(
            f"{n:03}", {2000: 8, 2001: co2_2001, 2002: co2_2001 * (1 if n else 9)}
        )
    (outlier,) = ask("yoy_outliers", rows)
    assert outlier == pytest.approx(("003", 2001, 2, 0.1875, 0.125, 14.5 / 1.4826))


def test_fuel_switches_skip_years_without_fuel_emissions_and_prefer_coal_on_ties(ask):
    rows = [
        co2_row("AAA", 2000, coal_co2=2, gas_co2=2),
        co2_row("AAA", 2001, oil_co2=0),
        co2_row("AAA", 2003, oil_co2=4, gas_co2=4),
        co2_row("AAA", 2004, 0, gas_co2=1),
    ]
    assert ask("leading_fuel_switches", rows) == [
        ("AAA", 2003, 2000, "coal", "oil", 0.4),
        ("AAA", 2004, 2003, "oil", "gas", None),
    ]


def test_decoupling_category_boundaries(ask):
    end_values = {"AAA": (4, 2), "BBB": (8, 3), "CCC": (8, 4), "DDD": (8, 8)}
    rows = [
        co2_row(code, year, 4, gdp=4) for code in end_values for year in (2000, 2010)
    ]
    rows += [
        co2_row(code, 2009, co2, gdp=gdp) for code, (gdp, co2) in end_values.items()
    ]
    assert ask("growth_decoupling", rows) == [
        ("AAA", 2000, 2000, 2009, 0, -0.5, "no_growth"),
        ("BBB", 2000, 2000, 2009, 1, -0.25, "absolute"),
        ("CCC", 2000, 2000, 2009, 1, 0, "relative"),
        ("DDD", 2000, 2000, 2009, 1, 1, "coupled"),
    ]


def test_rollup_subtotals_count_distinct_countries(ask):
    co2 = [
        *build_co2_series("AAA", {2000: 2, 2001: 4}),
        co2_row("BBB", 2000, 6, oil_co2=1),
    ]
    assert ask("world_totals_rollup", co2, [indicator_row("BBB", 2000, 20)]) == [
        ("2000", "all", 2, 2, 8, 1, 4),
        ("2000", "fossil_dependent", 1, 1, 2, 0, 2),
        ("2000", "transitioning", 1, 1, 6, 1, 6),
        ("2001", "all", 1, 1, 4, 0, 4),
        ("2001", "fossil_dependent", 1, 1, 4, 0, 4),
        ("all", "all", 3, 2, 12, 1, 4),
        ("all", "fossil_dependent", 2, 1, 6, 0, 3),
        ("all", "transitioning", 1, 1, 6, 1, 6),
    ]


def test_missing_year_ends_spell_even_if_profile_is_unchanged(ask):
    shares = {2000: 10, 2001: None, 2003: 19.9, 2004: 20}
    indicators = [indicator_row("AAA", year, share) for year, share in shares.items()]
    assert ask(
        "energy_profile_spells",
        build_co2_series("AAA", dict.fromkeys(shares, 1)),
        indicators,
    ) == [
        ("AAA", 2000, 2001, "fossil_dependent", None, 1, False),
        ("AAA", 2003, 2003, "fossil_dependent", "fossil_dependent", 0, False),
        ("AAA", 2004, 2004, "transitioning", "fossil_dependent", 0, True),
    ]


def test_projection_applies_observed_transition_probabilities(ask):
    shares = [("AAA", 2000, 1), ("AAA", 2001, 1), ("BBB", 2000, 1), ("BBB", 2001, 20)]
    shares.append(("BBB", 2003, 50))
    co2 = [co2_row(*key) for *key, _ in shares]
    indicators = [indicator_row(*row) for row in shares]
    projected = ask("energy_profile_projection", co2, indicators)
    assert len(projected) == 93
    assert [countries for *_, countries in projected[:9]] == [
        1,
        1,
        0,
        0.5,
        1,
        0.5,
        0.25,
        1,
        0.75,
    ]


def test_grain_violations_distinguish_duplicates_from_conflicts(ask):
    co2 = [
        co2_row("AAA", 2000),
        co2_row("AAA", 2000, country="Other"),
        *[co2_row("AAA", 1989)] * 2,
    ]
    indicators = [
        indicator_row("AAA", year, None, load)
        for year in (2000, None)
        for load in (0, 0, 1)
    ]
    assert ask("grain_violations", co2, indicators) == [
        ("stg_co2", "AAA", 2000, 2, 1, 2),
        ("stg_indicators", "AAA", 2000, 3, 2, 1),
    ]


def test_dropped_rows_are_attributed_to_first_failing_filter(ask):
    rows = [co2_row(None, None), co2_row("OWIDX", None), co2_row("AAA", None)]
    rows += [co2_row("AAA", year, population=0) for year in (1989, 1990)]
    rows += [co2_row("AAA", 1990, None), *[co2_row("OWID", 1990)] * 2]
    assert ask("row_loss_funnel", rows) == [
        ("aggregate_code", 1, 1, 10, 0.125),
        ("before_1990", 1, 1, 10, 0.125),
        ("kept", 2, 1, 20, 0.25),
        ("no_co2", 1, 1, None, 0.125),
        ("no_code", 1, 0, 10, 0.125),
        ("no_population", 1, 1, 10, 0.125),
        ("no_year", 1, 1, 10, 0.125),
    ]


def test_ratio_checks_allow_one_percent_plus_absolute_tolerance(ask):
    rows = [
        co2_row("AAA", 2000, co2_per_capita=10.101, gdp=0, co2_per_gdp=5, trade_co2=1),
        *[co2_row("BBB", 2000, co2_per_capita=10.103)] * 2,
        co2_row("CCC", 2000, consumption_co2=8, trade_co2=2),
    ]
    assert ask("reported_ratio_checks", rows) == [
        *[("BBB", 2000, "co2_per_capita", 10.103, 10)] * 2,
        ("CCC", 2000, "trade_co2", 2, -2),
    ]


def test_column_statistics_ignore_nulls_and_include_duplicates(ask):
    rows = [co2_row("AAA", 2000, co2) for co2 in (-2, 1, 1)] + [
        co2_row(None, None, None, gdp=5)
    ]
    profile = {column: stats for _, column, *stats in ask("raw_column_profile", rows)}
    assert len(profile) == 20
    assert profile["co2"] == pytest.approx([4, 1, 1, 2, -2, 1, 0, 3**0.5])
    assert profile["gdp"] == [4, 3, 0, 1, 5, 5, 5, None]
    assert profile["urban_population_pct"] == [0, 0, 0, 0, None, None, None, None]


def test_country_code_coverage_requires_exact_match(ask):
    co2 = [*build_co2_series("AAA", {1989: 1, 2000: 1, 2001: 1}), co2_row("BBB", 2000)]
    keys = [("AAA", 2000), ("AAA", 2000), ("AAA", 2005), ("bbb", 2000), ("BBB", None)]
    assert ask("country_code_coverage", co2, [indicator_row(*key) for key in keys]) == [
        ("AAA", "both", 2, 2, 1, 2001),
        ("BBB", "co2_only", 1, 0, 0, 2000),
        ("bbb", "indicators_only", 0, 1, 0, None),
    ]


def test_release_diff_reports_added_removed_and_revised_values(ask):
    old_rows = [
        co2_row("AAA", 2000, 1),
        co2_row("AAA", 2000, 2, gdp=5),
        co2_row("OLD", 1950, None),
    ]
    new_lines = [
        make_csv_line("AAA", 2000, 2),
        make_csv_line("NEW", 2025, 3, population=None),
        make_csv_line("X", None),
    ]
    assert ask(
        "co2_release_diff", old_rows, co2_csv_lines=make_line_rows(new_lines)
    ) == [
        ("AAA", 2000, "gdp", "revised", 5, None),
        ("NEW", 2025, "co2", "added", None, 3),
        ("OLD", 1950, "population", "removed", 1e6, None),
    ]


def test_changes_to_or_from_null_are_restatements(ask):
    values = [(1, 0), (5, 0), (5, 1), (None, 2), (0, 3)]
    indicators = [indicator_row("AAA", 2000, share, load) for share, load in values]
    assert ask("indicator_restatements", [], indicators) == [
        ("AAA", 2000, "renewable_energy_pct", day(2), day(1), 5, None),
        ("AAA", 2000, "renewable_energy_pct", day(3), day(2), None, 0),
    ]


def test_pivot_uses_latest_valid_record_and_ignores_nulls(ask):
    records = [
        polled(1, 2, record("AAA", "2020", 7, "Old name")),
        polled(2, 2, record("AAA", "2020", 0, "New name")),
        polled(3, 1, record("AAA", "2020", 9)),
        polled(4, 5, record("AAA", "2020", None)),
        polled(5, 3, record("BBB", "2020", 80), ACCESS),
        polled(6, 3, record("CCC", "2020Q1")),
    ]
    assert ask("indicator_records_wide", [], indicator_records=records) == [
        ("AAA", "New name", 2020, 0, None, None, None, None, day(2)),
        ("BBB", None, 2020, None, None, None, 80, None, day(3)),
    ]


def test_sector_changes_sum_to_total_excluding_land_use(ask):
    rows = [
        co2_row("AAA", 1990, 10, coal_co2=6, oil_co2=1, land_use_change_co2=-2),
        co2_row("AAA", 1995, 99, coal_co2=50),
        co2_row("AAA", 2000, 8, coal_co2=1 / 3, gas_co2=9, land_use_change_co2=1),
        co2_row("ONE", 2000),
    ]
    assert [row[1:] for row in ask("sector_change_attribution", rows)] == [
        ("coal", 1990, 2000, 6, 0.333333, -5.666667, True),
        ("gas", 1990, 2000, 0, 9, 9, False),
        ("land_use_change", 1990, 2000, -2, 1, 3, True),
        ("oil", 1990, 2000, 1, 0, -1, False),
        ("other_industry", 1990, 2000, 0, 0, 0, False),
        ("unattributed", 1990, 2000, 3, -1.333333, -4.333333, False),
    ]
