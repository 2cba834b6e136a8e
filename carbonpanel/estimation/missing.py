"""Imputation models for two missing values that the marts fill with misleading defaults.

The marts treat a missing renewable share as fossil dependent and missing consumption as zero. Both
models are trained on earlier years only and evaluated on later years.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonpanel.estimation.linear import fit_least_squares
from carbonpanel.functions import rules
from carbonpanel.models.definition import GRAIN
from carbonpanel.models.panel import COUNTRY_WINDOW
from carbonpanel.storage.scratch import materialize

log = logging.getLogger(__name__)

LAST_TRAINING_YEAR = 2015

# Features derived from the CO2 source only, excluding consumption and trade.
_FEATURE_EXPRS = {
    "log_population": "ln(population)",
    "log_income": f"ln({rules.GDP_PER_CAPITA})",
    "log_emissions": f"ln({rules.TONNES_PER_CAPITA})",
    **{
        f"{fuel}_share": rules.clip(rules.share_of_co2(rules.fuel_amount(fuel)), 0, 1)
        for fuel in rules.FUELS
    },
}

_TREE_DEPTH = 6
# Lower than any real feature value, so the tree can split missing values into their own branch.
_MISSING_SENTINEL = -1000.0

# Consumption-to-production ratios above 5 or below 1/5 are treated as data errors and clipped.
_LOG_RATIO_RANGE = (-math.log(5), math.log(5))
_RECENT_YEARS = 3


@dataclass(frozen=True)
class HoldoutScore:
    """Test set metrics for a model and a naive baseline. Both are None if the test set is empty."""

    test_rows: int
    model: float | None
    baseline: float | None


def classify_profiles(
    enriched_df: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> tuple[DataFrame, HoldoutScore]:
    """Predict each country-year's energy profile with a decision tree and score its accuracy."""
    features = _FEATURE_EXPRS | {
        "carbon_intensity": f"last(co2_per_unit_energy) IGNORE NULLS OVER ({COUNTRY_WINDOW})"
    }
    features_df = materialize(
        enriched_df.selectExpr(
            *GRAIN,
            _train_test_split_sql("renewable_energy_pct", last_training_year),
            "nvl2(renewable_energy_pct, energy_profile, NULL) AS known_profile",
            *(
                f"coalesce({sql}, {_MISSING_SENTINEL}D) AS {name}"
                for name, sql in features.items()
            ),
        )
    )
    majority_class = (
        features_df.filter("split = 'train'")
        .selectExpr("mode(known_profile, true)")
        .first()[0]
    )
    baseline = f"'{majority_class or rules.FOSSIL_DEPENDENT}'"
    if majority_class:
        predictions_df = _with_tree_prediction(features_df, list(features))
    else:
        predictions_df = features_df.selectExpr("*", f"{baseline} AS predicted_profile")

    result_df = predictions_df.selectExpr(
        *GRAIN, "split", "known_profile", "predicted_profile"
    )
    accuracy_template = "avg(CAST(known_profile = {} AS DOUBLE))"
    score = _compute_holdout_score(
        result_df, accuracy_template, "predicted_profile", baseline
    )
    log.info("energy class accuracy: %s", score)
    return result_df, score


def impute_consumption(
    country_years_df: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> tuple[DataFrame, HoldoutScore]:
    """Predict consumption-based CO2 and score the median absolute error relative to production.

    A linear regression predicts the log ratio of consumption to production. Countries with training
    data also get an offset equal to the median residual of their most recent training years.
    """
    features = {
        name: f"coalesce({sql}, 0D)" for name, sql in _FEATURE_EXPRS.items()
    } | {"lacks_income": f"CAST({_FEATURE_EXPRS['log_income']} IS NULL AS DOUBLE)"}
    features_df = materialize(
        country_years_df.filter("co2_mt > 0").selectExpr(
            *GRAIN,
            _train_test_split_sql("consumption_co2_mt", last_training_year),
            "co2_mt",
            "consumption_co2_mt AS reported_mt",
            f"{rules.clip('ln(consumption_co2_mt / co2_mt)', *_LOG_RATIO_RANGE)} AS log_ratio",
            *(f"{sql} AS {name}" for name, sql in features.items()),
        )
    )
    train_df = features_df.filter("split = 'train'")
    prediction = fit_least_squares(train_df, "log_ratio", list(features)).prediction
    offsets_df = (
        train_df.selectExpr(
            "*", f"row_number() OVER ({COUNTRY_WINDOW} DESC) AS recency"
        )
        .filter(f"recency <= {_RECENT_YEARS}")
        .groupBy("country_code")
        .agg(F.expr(f"median(log_ratio - {prediction}) AS offset"))
    )
    ratio = (
        f"exp({rules.clip(f'{prediction} + coalesce(offset, 0)', *_LOG_RATIO_RANGE)})"
    )
    result_df = (
        features_df.join(offsets_df, "country_code", "left")
        .selectExpr(
            *GRAIN,
            "split",
            "co2_mt",
            "reported_mt",
            f"co2_mt * {ratio} AS predicted_mt",
        )
        .selectExpr("*", "coalesce(reported_mt, predicted_mt) - co2_mt AS trade_gap_mt")
    )
    error_template = "percentile_approx(abs({} - reported_mt) / co2_mt, 0.5)"
    score = _compute_holdout_score(result_df, error_template, "predicted_mt", "co2_mt")
    log.info("median error of imputed consumption: %s", score)
    return result_df, score


def _with_tree_prediction(features_df: DataFrame, features: list[str]) -> DataFrame:
    classes = f"array{rules.ENERGY_PROFILES}"
    assembled_df = VectorAssembler(inputCols=features, outputCol="features").transform(
        features_df
    )
    label = F.expr(f"array_position({classes}, known_profile) - 1D").alias(
        "label",
        metadata={"ml_attr": {"type": "nominal", "vals": rules.ENERGY_PROFILES}},
    )
    tree = DecisionTreeClassifier(maxDepth=_TREE_DEPTH, minInstancesPerNode=5, seed=0)
    model = tree.fit(assembled_df.filter("split = 'train'").select("features", label))
    return model.transform(assembled_df).selectExpr(
        "*", f"{classes}[CAST(prediction AS INT)] AS predicted_profile"
    )


def _train_test_split_sql(label_col: str, last_training_year: int) -> str:
    return f"""
        CASE WHEN {label_col} IS NULL THEN 'unlabelled'
             WHEN reference_year <= {last_training_year} THEN 'train'
             ELSE 'test' END AS split"""


def _compute_holdout_score(
    predictions_df: DataFrame, metric: str, model_expr: str, baseline_expr: str
) -> HoldoutScore:
    """Evaluate the model and baseline predictions on the test set.

    `metric` is a SQL aggregate with a `{}` placeholder for the prediction.
    """
    test_df = predictions_df.filter("split = 'test'")
    return HoldoutScore(
        *test_df.selectExpr(
            "count(1)", metric.format(model_expr), metric.format(baseline_expr)
        ).first()
    )
