"""Single-pass least squares: Spark aggregates the moments, NumPy solves the normal equations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from carbonpanel.functions import rules
from carbonpanel.operators.bounded import create_small_df
from carbonpanel.storage.scratch import materialize

LAST_TRAINING_YEAR = 2019

# Standardized features are collinear if a component explains less than this fraction of variance.
COLLINEARITY_THRESHOLD = 1e-12

_INDICATOR_FEATURES = (
    "renewable_energy_pct",
    "electricity_access_pct",
    "urban_population_pct",
)
_COEFFICIENTS_SCHEMA = (
    "term STRING, coefficient DOUBLE, train_rows BIGINT, test_rows BIGINT, "
    "train_rmse DOUBLE, test_rmse DOUBLE"
)


@dataclass(frozen=True)
class LinearFit:
    """A least squares fit. If rank deficient, it minimizes the norm of the standardized slopes."""

    intercept: float
    slopes: dict[str, float]
    is_unique: bool

    @property
    def prediction(self) -> str:
        """SQL expression that computes the fitted value from the feature columns."""
        terms = (f"{slope!r}D * {feature}" for feature, slope in self.slopes.items())
        return f"({' + '.join([f'{self.intercept!r}D', *terms])})"


def fit_least_squares(df: DataFrame, target: str, features: Sequence[str]) -> LinearFit:
    """Regress `target` on `features` with an intercept. The columns must not contain nulls."""
    columns = [*features, target]
    covariance_exprs = (
        f"array({', '.join(f'covar_pop({min(a, b)}, {max(a, b)})' for b in columns)})"
        for a in features
    )
    moments = df.selectExpr(
        "count(1) AS rows",
        f"array({', '.join(f'avg({column})' for column in columns)}) AS means",
        f"array({', '.join(f'min({name}) < max({name})' for name in features)}) AS varies",
        f"array({', '.join(covariance_exprs)}) AS covariance",
    ).first()
    if not moments.rows:
        return LinearFit(0.0, dict.fromkeys(features, 0.0), is_unique=False)

    covariance = np.array(moments.covariance)
    means = np.array(moments.means)
    # Give constant features an infinite scale so that they drop out of the system.
    scale = np.where(moments.varies, np.sqrt(np.diag(covariance)), np.inf)
    standardized_slopes, _, rank, _ = np.linalg.lstsq(
        covariance[:, :-1] / np.outer(scale, scale),
        covariance[:, -1] / scale,
        COLLINEARITY_THRESHOLD,
    )
    slopes = standardized_slopes / scale
    return LinearFit(
        float(means[-1] - slopes @ means[:-1]),
        dict(zip(features, slopes.tolist(), strict=True)),
        is_unique=bool(rank == len(features)),
    )


def regress_per_capita_emissions(
    enriched_df: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Regress log emissions per capita on log GDP per capita and three indicators.

    Years after `last_training_year` form the test set. Returns one row per term, or an empty
    DataFrame if the training data does not identify the coefficients.
    """
    features_df = materialize(
        enriched_df.filter("co2_mt > 0 AND gdp_usd > 0")
        .selectExpr(
            f"reference_year <= {last_training_year} AS trains",
            f"ln({rules.TONNES_PER_CAPITA}) AS target",
            f"ln({rules.GDP_PER_CAPITA}) AS log_gdp_per_capita",
            *_INDICATOR_FEATURES,
        )
        .dropna()
    )
    features = ["log_gdp_per_capita", *_INDICATOR_FEATURES]
    fit = fit_least_squares(features_df.filter("trains"), "target", features)
    if not fit.is_unique:
        return create_small_df(enriched_df.sparkSession, [], _COEFFICIENTS_SCHEMA)

    coefficients = {"intercept": fit.intercept, **fit.slopes}
    terms = ", ".join(f"'{term}', {value!r}D" for term, value in coefficients.items())
    squared_error = f"pow(target - {fit.prediction}, 2)"
    return features_df.selectExpr(
        "count_if(trains) AS train_rows",
        "count_if(NOT trains) AS test_rows",
        f"sqrt(avg({squared_error}) FILTER (WHERE trains)) AS train_rmse",
        f"sqrt(avg({squared_error}) FILTER (WHERE NOT trains)) AS test_rmse",
    ).selectExpr(f"stack({len(coefficients)}, {terms}) AS (term, coefficient)", "*")
