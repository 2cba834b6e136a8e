"""Huber regressions fitted for all years at once, with one pass over the data per iteration."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonpanel.functions import rules
from carbonpanel.operators.bounded import broadcast_if_small
from carbonpanel.storage.scratch import materialize

log = logging.getLogger(__name__)

HUBER_THRESHOLD = 0.5
MIN_DISTINCT_INCOMES = 5
TOLERANCE = 1e-10

# Weight of the outliers in the Hessian. Near 0 gives a Newton step, which reaches the minimum once
# the inlier set is correct. 1 gives a reweighted least squares (IRLS) step, which always descends.
_DAMPING_FACTORS = (1e-12, 1e-3, 0.1, 1.0)

# Each fit is parameterized as `level + tilt * z`, where z = (x - centre) / scale.
_FIT_COLUMNS = ("reference_year", "points", "centre", "scale", "level", "tilt")


def fit_huber_regressions(
    points_df: DataFrame, threshold: float = HUBER_THRESHOLD
) -> DataFrame:
    """Fit a Huber regression of `y` on `x` for each year with enough distinct x values.

    `points_df` should be materialized. Iteration stops for a year once its fit has `converged` or
    no step reduces its `loss`.
    """
    initial_df = (
        points_df.groupBy("reference_year")
        .agg(
            F.expr("count(1) AS points"),
            F.expr("avg(x) AS centre"),
            F.expr("stddev_pop(x) AS scale"),
            F.expr("avg(y) AS level"),
            F.expr("try_divide(covar_pop(x, y), stddev_pop(x)) AS tilt"),
            # A theta sketch is exact at low cardinality and avoids shuffling the values.
            F.expr("theta_sketch_estimate(theta_sketch_agg(x, 6)) AS distinct_x"),
        )
        .filter(f"distinct_x >= {MIN_DISTINCT_INCOMES}")
        .selectExpr(*_FIT_COLUMNS, "double('inf') AS loss_before")
    )
    fits_df = broadcast_if_small(
        _select_best_fits(points_df, broadcast_if_small(initial_df), threshold)
    )
    is_finished = F.expr("converged OR loss >= loss_before")
    while not fits_df.filter(~is_finished).isEmpty():
        updated_df = _select_best_fits(
            points_df, _generate_candidate_fits(fits_df.filter(~is_finished)), threshold
        )
        fits_df = broadcast_if_small(
            fits_df.filter(is_finished).unionByName(updated_df)
        )
    return fits_df


def estimate_income_elasticities(country_years_df: DataFrame) -> DataFrame:
    """Estimate the income elasticity of emissions per capita for each year."""
    points_df = materialize(
        country_years_df.filter("co2_mt > 0 AND gdp_usd > 0").selectExpr(
            "reference_year",
            f"ln({rules.GDP_PER_CAPITA}) AS x",
            f"ln({rules.TONNES_PER_CAPITA}) AS y",
        )
    )
    fits_df = fit_huber_regressions(points_df)
    num_converged, num_fitted = fits_df.selectExpr(
        "count_if(converged)", "count(1)"
    ).first()
    log_level = logging.INFO if num_converged == num_fitted else logging.WARNING
    log.log(
        log_level,
        "income elasticity: %d of %d years converged",
        num_converged,
        num_fitted,
    )
    return fits_df.selectExpr(
        "reference_year",
        "points AS countries",
        "level - tilt / scale * centre AS intercept",
        "tilt / scale AS elasticity",
        "loss AS mean_loss",
    )


def _generate_candidate_fits(fits_df: DataFrame) -> DataFrame:
    """Generate one update per fit and damping factor, solving the 2x2 system by Cramer's rule."""
    hessian = (
        "zip_with(inlier_moments, outlier_moments, (near, far) -> near + damping * far)"
    )
    determinant = "m[0] * m[2] - m[1] * m[1]"
    return (
        fits_df.selectExpr(
            "*",
            f"explode(array({', '.join(f'{d}D' for d in _DAMPING_FACTORS)})) AS damping",
        )
        .selectExpr("*", f"{hessian} AS m")
        .selectExpr(
            *_FIT_COLUMNS[:-2],
            f"level + try_divide(m[2] * pull[0] - m[1] * pull[1], {determinant}) AS level",
            f"tilt + try_divide(m[0] * pull[1] - m[1] * pull[0], {determinant}) AS tilt",
            "loss AS loss_before",
        )
        .filter("level IS NOT NULL")
    )


def _select_best_fits(
    points_df: DataFrame, candidates_df: DataFrame, threshold: float
) -> DataFrame:
    """Evaluate all candidate fits in a single pass and return the best one for each year."""
    is_inlier = f"abs(error) <= {threshold}D"

    def moments_sql(weight: str) -> str:
        return f"array(avg({weight}), avg({weight} * z), avg({weight} * z * z))"

    return (
        points_df.join(candidates_df, "reference_year")
        .selectExpr("*", "(x - centre) / scale AS z")
        .selectExpr("*", "y - level - tilt * z AS error")
        .selectExpr("*", f"{rules.clip('error', -threshold, threshold)} AS clipped")
        .selectExpr(
            "*", f"IF({is_inlier}, 0D, try_divide(clipped, error)) AS outlier_weight"
        )
        .groupBy(candidates_df.columns)
        .agg(
            F.expr("avg(clipped * (error - clipped / 2)) AS loss"),
            F.expr("array(avg(clipped), avg(clipped * z)) AS pull"),
            F.expr(f"{moments_sql(f'IF({is_inlier}, 1D, 0D)')} AS inlier_moments"),
            F.expr(f"{moments_sql('outlier_weight')} AS outlier_moments"),
        )
        .selectExpr(
            "*", f"greatest(abs(pull[0]), abs(pull[1])) <= {TOLERANCE}D AS converged"
        )
        .groupBy("reference_year")
        .agg(F.expr("min_by(struct(*), (NOT converged, loss, level, tilt)) AS best"))
        .select("best.*")
    )
