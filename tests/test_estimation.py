"""Test the statistical models against dense NumPy solutions and on held-out years."""

from __future__ import annotations

import logging
import math
from itertools import product

import numpy as np
import pandas as pd
import pytest

from carbonpanel.estimation import fixed_effects, queries
from tests.builders import co2_row, indicator_row
from tests.comparing import run_reference_query, collect_sorted_rows
from tests.odd_tables import generate_edge_case_tables

KEY_COLUMNS = ["country_code", "reference_year"]
PERCENTAGE_COLUMNS = [
    "renewable_energy_pct",
    "electricity_access_pct",
    "urban_population_pct",
]
FUEL_SHARE_COLUMNS = ["coal_share", "oil_share", "gas_share"]


@pytest.fixture(params=["sample", "odd"])
def folder(request, sample_dir, land) -> str:
    return (
        sample_dir("0.01")
        if request.param == "sample"
        else land(**generate_edge_case_tables(seed=4))
    )


@pytest.fixture(params=["0.01", "0.1", "built"])
def learnable(request, sample_dir, land) -> str:
    """Return a directory of sample data, or of simple synthetic trends with edge-case noise."""
    if request.param != "built":
        return sample_dir(request.param)
    edge_case_tables = generate_edge_case_tables(seed=7)
    co2 = edge_case_tables["co2_raw"][:200]
    indicators = edge_case_tables["indicators_raw"][:200]
    for index, year in product(range(40), range(2005, 2025)):
        code = f"{index:03}"
        total = 10 * (0.96 + index / 500) ** (year - 2005)
        measures = {
            "coal_co2": total * index / 40,
            "consumption_co2": total * (0.7 + index / 60),
        }
        co2.append(co2_row(code, year, total, **measures))
        indicators.append(indicator_row(code, year, 80 - 2 * index))
    return land(co2_raw=co2, indicators_raw=indicators)


@pytest.fixture
def years(folder) -> pd.DataFrame:
    return run_reference_query("enriched_years", folder).to_pandas()


@pytest.fixture
def ask(spark):
    return lambda query, input_dir: query(spark, input_dir).toArrow().to_pandas()


def build_log_transformed_data(country_years: pd.DataFrame) -> pd.DataFrame:
    valid_df = country_years.query("co2 > 0 and gdp > 0")
    gdp_per_capita = valid_df.gdp / valid_df.population
    co2_per_capita = valid_df.co2 / valid_df.population * 1e6
    return valid_df.assign(x=np.log(gdp_per_capita), y=np.log(co2_per_capita))


def test_regression_matches_dense_least_squares(ask, folder, years):
    df = (
        build_log_transformed_data(years)
        .dropna(subset=PERCENTAGE_COLUMNS)
        .assign(one=1.0)
    )
    design = df[["one", "x", *PERCENTAGE_COLUMNS]]
    train_mask = df.reference_year <= 2019
    coefficients = np.linalg.lstsq(design[train_mask], df.y[train_mask])[0]
    squared_errors = (df.y - design @ coefficients) ** 2

    fit = ask(queries.per_capita_regression, folder).set_index("term")
    terms = ["intercept", "log_gdp_per_capita", *PERCENTAGE_COLUMNS]
    assert list(fit.coefficient[terms]) == pytest.approx(coefficients, rel=1e-9)
    for split, split_errors in (
        ("train", squared_errors[train_mask]),
        ("test", squared_errors[~train_mask]),
    ):
        assert set(fit[f"{split}_rows"]) == {len(split_errors)}
        assert list(fit[f"{split}_rmse"].unique()) == pytest.approx(
            [math.sqrt(split_errors.mean())]
        )


def test_regression_returns_no_rows_for_collinear_indicators(spark, land):
    co2 = [co2_row("AAA", 2000 + n, 1 + n % 3, gdp=2.0 + n) for n in range(12)]
    indicators = [
        indicator_row("AAA", 2000 + n, n % 5)
        | {"electricity_access_pct": n * 0.1, "urban_population_pct": 90 - n * 0.7}
        for n in range(12)
    ]
    input_dir = land(co2_raw=co2, indicators_raw=indicators)
    assert queries.per_capita_regression(spark, input_dir).isEmpty()


def test_fixed_effects_match_dummy_variable_regression(ask, folder, years, caplog):
    caplog.set_level(logging.INFO, "carbonpanel")
    fit = ask(queries.urbanization_fixed_effects, folder)
    assert (
        len(fit)
        == years.query("energy_use_per_capita_kgoe > 0").urban_population_pct.count()
    )
    regressors = fit[["urban_population_pct", *KEY_COLUMNS]]
    design = pd.get_dummies(regressors, columns=KEY_COLUMNS, dtype=float).to_numpy()
    coefficients = np.linalg.lstsq(design, fit.log_energy)[0]
    assert list(fit.slope.unique()) == pytest.approx([coefficients[0]], rel=1e-8)
    assert fit.fitted.to_numpy() == pytest.approx(design @ coefficients, abs=1e-9)
    assert "converged=True" in caplog.text


def test_fixed_effects_iterative_fallback_matches_direct_solver(ask, land, monkeypatch):
    keys = [
        (code, year)
        for n, code in enumerate("ABCDE")
        for year in range(2000 + n % 3, 2004)
    ]
    indicators = [
        indicator_row(
            *key, urban_population_pct=n * n % 17, energy_use_per_capita_kgoe=1 + n % 5
        )
        for n, key in enumerate(keys)
    ]
    input_dir = land(co2_raw=[co2_row(*key) for key in keys], indicators_raw=indicators)
    direct_fit = (
        ask(queries.urbanization_fixed_effects, input_dir)
        .set_index(KEY_COLUMNS)
        .sort_index()
    )
    monkeypatch.setattr(fixed_effects, "MAX_MATRIX_YEARS", 3)
    iterative_fit = (
        ask(queries.urbanization_fixed_effects, input_dir)
        .set_index(KEY_COLUMNS)
        .sort_index()
    )
    pd.testing.assert_frame_equal(iterative_fit, direct_fit, rtol=1e-8)


@pytest.mark.parametrize("matrix_years", [1, 10])
def test_slope_is_null_when_absorbed_by_fixed_effects(
    ask, land, monkeypatch, matrix_years
):
    monkeypatch.setattr(fixed_effects, "MAX_MATRIX_YEARS", matrix_years)
    keys = [("AAA", 2000), ("AAA", 2001), ("BBB", 2000), ("BBB", 2001), ("CCC", 2010)]
    urban = (0.1, 0.3, 50.1, 50.3, 7)
    energy = (1, 1, 1, math.exp(4), math.exp(2))
    indicators = [
        indicator_row(*key, urban_population_pct=x, energy_use_per_capita_kgoe=y)
        for key, x, y in zip(keys, urban, energy, strict=True)
    ]
    input_dir = land(co2_raw=[co2_row(*key) for key in keys], indicators_raw=indicators)
    fit = ask(queries.urbanization_fixed_effects, input_dir).sort_values(KEY_COLUMNS)
    assert fit.slope.isna().all()
    assert list(fit.fitted) == pytest.approx([-1, 1, 1, 3, 2])


def test_robust_regression_minimizes_huber_loss(ask, folder, years):
    fits = ask(queries.robust_income_elasticity, folder).set_index("reference_year")
    by_year = build_log_transformed_data(years).groupby("reference_year")
    eligible_years = {
        year: year_df for year, year_df in by_year if year_df.x.nunique() >= 5
    }
    assert sorted(fits.index) == sorted(eligible_years)
    for year, year_df in eligible_years.items():
        fit = fits.loc[year]
        residuals = year_df.y - fit.intercept - fit.elasticity * year_df.x
        losses = np.where(
            residuals.abs() <= 0.5, residuals**2 / 2, 0.5 * residuals.abs() - 0.125
        )
        assert (fit.countries, fit.mean_loss) == pytest.approx(
            (len(year_df), losses.mean())
        )
        # The loss is convex, so a zero gradient implies a global minimum.
        clipped_residuals = residuals.clip(-0.5, 0.5)
        assert (
            clipped_residuals.mean(),
            (clipped_residuals * year_df.x).mean(),
        ) == pytest.approx((0, 0), abs=1e-8)


def test_robust_regression_scales_to_many_years(ask, land):
    rows = [
        co2_row(str(n), year, 2.0**n, gdp=4.0**n)
        for year in range(2000, 12_100)
        for n in range(5)
    ]
    fits = ask(queries.robust_income_elasticity, land(co2_raw=rows))
    assert list(fits.elasticity) == pytest.approx([0.5] * 10_100)


def test_peers_match_exact_nearest_neighbours(ask, folder, years):
    valid_df = years.query("co2 > 0").dropna(subset=PERCENTAGE_COLUMNS)
    latest_df = valid_df.sort_values(KEY_COLUMNS).groupby("country_code").tail(1)
    log_co2_per_capita = np.log10(latest_df.co2 / latest_df.population * 1e6)
    points = np.column_stack([latest_df[PERCENTAGE_COLUMNS] / 100, log_co2_per_capita])
    nearest_distances = np.sort(np.linalg.norm(points[:, None] - points, axis=2))[
        :, 1:6
    ]

    peers_df = ask(queries.peer_countries, folder).sort_values(
        ["country_code", "position"]
    )
    assert list(peers_df.country_code.unique()) == list(latest_df.country_code)
    assert peers_df.distance.to_numpy() == pytest.approx(nearest_distances.ravel())


def test_clusters_converge_and_explain_most_variance(ask, folder):
    clustered_df = ask(queries.fuel_mix_clusters, folder)
    points = clustered_df[FUEL_SHARE_COLUMNS].to_numpy()
    centroids = clustered_df.groupby("cluster_id")[FUEL_SHARE_COLUMNS].mean()
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)
    assigned_distances = distances[np.arange(len(points)), clustered_df.cluster_id]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert clustered_df.distance.to_numpy() == pytest.approx(assigned_distances)
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.001
    assert (assigned_distances**2).sum() <= 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("mixes", [1, 3, 5])
def test_up_to_k_distinct_fuel_mixes_get_separate_clusters(ask, land, mixes):
    rows = [co2_row(f"{n:03}", 2000, 10, coal_co2=min(n, mixes - 1)) for n in range(60)]
    clustered_df = ask(queries.fuel_mix_clusters, land(co2_raw=rows))
    assert sorted(clustered_df.cluster_id.unique()) == list(range(mixes))
    assert clustered_df.distance.max() == pytest.approx(0)


def test_forecast_rows_baselines_and_actuals(spark, land):
    co2_by_year = {
        2010: 1,
        2011: 2,
        2012: 3,
        2013: 4,
        2018: 5,
        2019: 0,
        2021: 7,
        2025: 9,
    }
    rows = [co2_row("AAA", year, co2) for year, co2 in co2_by_year.items()]
    rows += [co2_row("FEW", year) for year in range(2016, 2022)]
    forecast_df = queries.emissions_forecast(spark, land(co2_raw=rows))
    assert collect_sorted_rows(forecast_df.drop("forecast_mt")) == [
        ("AAA", year, 5, 7 if year == 2021 else None) for year in range(2020, 2025)
    ]


def test_imputation_splits_and_trade_gaps(spark, land):
    cases = [(2015, 10, 12), (2016, 10, 7), (2017, 10, None), (2018, 0, 5)]
    rows = [
        co2_row("AAA", year, co2, consumption_co2=consumption)
        for year, co2, consumption in cases
    ]
    train, test, unlabelled = collect_sorted_rows(
        queries.consumption_imputation(spark, land(co2_raw=rows))
    )
    assert (train[2:5], train[6]) == (("train", 10, 12), 2)
    assert (test[2:5], test[6]) == (("test", 10, 7), -3)
    assert (unlabelled[2:5], unlabelled[6]) == (
        ("unlabelled", 10, None),
        unlabelled[5] - 10,
    )


def test_classifier_splits_and_known_classes(spark, land):
    co2 = [co2_row("AAA", year) for year in range(2014, 2018)]
    cases = [
        (2014, 50, 0),
        (2015, 90, 0),
        (2015, 20, 1),
        (2016, 19.9, 0),
        (2017, None, 0),
    ]
    input_dir = land(
        co2_raw=co2, indicators_raw=[indicator_row("AAA", *case) for case in cases]
    )
    assert [
        row[1:4]
        for row in collect_sorted_rows(
            queries.energy_profile_classifier(spark, input_dir)
        )
    ] == [
        (2014, "train", "high_renewable"),
        (2015, "train", "transitioning"),
        (2016, "test", "fossil_dependent"),
        (2017, "unlabelled", None),
    ]


def test_forecast_outperforms_last_value_baseline(ask, learnable):
    forecast_df = ask(queries.emissions_forecast, learnable).query("actual_mt > 0")
    errors = (
        forecast_df[["forecast_mt", "baseline_mt"]]
        .div(forecast_df.actual_mt, axis=0)
        .sub(1)
        .abs()
        .median()
    )
    assert errors.forecast_mt < 0.9 * errors.baseline_mt


def test_classifier_outperforms_majority_class_baseline(ask, learnable):
    predictions_df = ask(queries.energy_profile_classifier, learnable)
    majority_class = predictions_df.query("split == 'train'").known_profile.mode()[0]
    test_df = predictions_df.query("split == 'test'")
    accuracy = (test_df.known_profile == test_df.predicted_profile).mean()
    assert accuracy >= (test_df.known_profile == majority_class).mean() + 0.1


def test_consumption_imputation_outperforms_no_trade_baseline(ask, learnable):
    test_df = ask(queries.consumption_imputation, learnable).query("split == 'test'")
    absolute_errors = (
        test_df[["predicted_mt", "co2_mt"]].sub(test_df.reported_mt, axis=0).abs()
    )
    relative_errors = absolute_errors.div(test_df.co2_mt, axis=0).median()
    assert relative_errors.predicted_mt <= 0.9 * relative_errors.co2_mt


@pytest.mark.parametrize(
    ("query", "prediction", "table", "label", "last_known_year"),
    [
        ("emissions_forecast", "forecast_mt", "co2_raw", "co2", 2019),
        ("consumption_imputation", "predicted_mt", "co2_raw", "consumption_co2", 2015),
        (
            "energy_profile_classifier",
            "predicted_profile",
            "indicators_raw",
            PERCENTAGE_COLUMNS[0],
            2015,
        ),
    ],
)
def test_edge_case_rows_get_valid_predictions_without_label_leakage(
    spark, land, query, prediction, table, label, last_known_year
):
    tables = generate_edge_case_tables(seed=5)
    relabelled = [
        row | {label: 77.0} if (row["year"] or 0) > last_known_year else row
        for row in tables[table]
    ]

    def collect_predictions(input_tables: dict[str, list[dict]]) -> list:
        predictions_df = getattr(queries, query)(spark, land(**input_tables))
        return [
            value
            for *_, value in collect_sorted_rows(
                predictions_df, *KEY_COLUMNS, prediction
            )
        ]

    before = collect_predictions(tables)
    after = collect_predictions(tables | {table: relabelled})
    assert before
    assert before == pytest.approx(after)
    assert all(isinstance(value, str) or 0 <= value < math.inf for value in before)


@pytest.mark.parametrize(
    "query",
    [
        queries.per_capita_regression,
        queries.urbanization_fixed_effects,
        queries.robust_income_elasticity,
        queries.emissions_forecast,
        queries.peer_countries,
        queries.fuel_mix_clusters,
        queries.energy_profile_classifier,
        queries.consumption_imputation,
    ],
)
def test_empty_input_returns_no_rows(spark, land, query):
    assert query(spark, land()).collect() == []
