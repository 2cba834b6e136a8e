"""Exact two-way fixed effects regression with country and year effects.

Demeaning by country absorbs any number of country effects (Frisch-Waugh-Lovell theorem). This
leaves a linear system with one unknown per calendar year, built from Spark aggregates, so even an
unbalanced panel needs no iteration over the data. Panels with too many years for that matrix fall
back to the conjugate gradient method, which keeps all parameters in Spark.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonpanel.estimation.linear import COLLINEARITY_THRESHOLD
from carbonpanel.models.definition import GRAIN
from carbonpanel.operators.bounded import (
    broadcast_if_small,
    collect_small,
    create_small_df,
)
from carbonpanel.storage.scratch import ScratchScope, materialize

log = logging.getLogger(__name__)

MAX_MATRIX_YEARS = 2_000
TOLERANCE = 1e-9

_COUNTRY_WINDOW = "PARTITION BY country_code"


@dataclass(frozen=True)
class TwoWayFit:
    """Result of a two-way fixed effects regression.

    `slope` is None if x is collinear with the fixed effects. `imbalance` is the largest absolute
    yearly mean residual.
    """

    slope: float | None
    year_effects: dict[int, float]
    imbalance: float


def fit_two_way(panel_df: DataFrame, x: str, y: str) -> TwoWayFit:
    """Regress y on x with country and year fixed effects. Expects one row per country-year."""
    demeaned_df = panel_df.selectExpr(
        "reference_year",
        f"{x} AS raw_x",
        f"{x} - avg({x}) OVER ({_COUNTRY_WINDOW}) AS x",
        f"{y} - avg({y}) OVER ({_COUNTRY_WINDOW}) AS y",
    )
    terms = ("1", "x", "y", "x * x", "x * y", "raw_x * raw_x")
    yearly_df = demeaned_df.groupBy("reference_year").agg(
        *(F.expr(f"sum({term})") for term in terms)
    )
    sums = sorted(collect_small(yearly_df, MAX_MATRIX_YEARS))
    if not sums:
        return TwoWayFit(None, {}, 0.0)
    years = [row.reference_year for row in sums]
    row_counts, sum_x, sum_y, xx, xy, raw_xx = np.array(
        [row[1:] for row in sums], dtype=float
    ).T

    system = np.diag(row_counts) - _build_year_overlap_matrix(panel_df, years)
    inverse = _pseudo_inverse(system, row_counts)
    x_effects = inverse @ sum_x
    y_effects = inverse @ sum_y
    residual_ss = xx.sum() - sum_x @ x_effects
    is_identified = _is_slope_identified(residual_ss, xx.sum(), raw_xx.sum())
    slope = (
        float((xy.sum() - sum_x @ y_effects) / residual_ss) if is_identified else 0.0
    )

    year_effects = y_effects - slope * x_effects
    mean_residuals = (sum_y - slope * sum_x - system @ year_effects) / row_counts
    return TwoWayFit(
        slope if is_identified else None,
        dict(zip(years, year_effects.tolist(), strict=True)),
        float(abs(mean_residuals).max()),
    )


def regress_energy_on_urbanization(enriched_df: DataFrame) -> DataFrame:
    """Regress log energy use per capita on urbanization with country and year fixed effects."""
    valid_df = enriched_df.filter(
        "urban_population_pct IS NOT NULL AND energy_use_per_capita_kgoe > 0"
    )
    log_energy = "ln(energy_use_per_capita_kgoe) AS log_energy"
    panel_df = materialize(
        valid_df.selectExpr(*GRAIN, "urban_population_pct", log_energy)
    )
    if panel_df.select("reference_year").distinct().count() > MAX_MATRIX_YEARS:
        return _fit_iteratively(panel_df, "urban_population_pct", "log_energy")
    fit = fit_two_way(panel_df, "urban_population_pct", "log_energy")
    _log_convergence(fit.slope, fit.imbalance)
    params_df = create_small_df(
        panel_df.sparkSession,
        ((year, effect, fit.slope) for year, effect in fit.year_effects.items()),
        "reference_year BIGINT, year_effect DOUBLE, slope DOUBLE",
    )
    common_terms = "(coalesce(slope, 0) * urban_population_pct + year_effect)"
    country_effect = f"avg(log_energy - {common_terms}) OVER ({_COUNTRY_WINDOW})"
    return panel_df.join(F.broadcast(params_df), "reference_year").selectExpr(
        *panel_df.columns, f"{common_terms} + {country_effect} AS fitted", "slope"
    )


def _fit_iteratively(panel_df: DataFrame, x: str, y: str) -> DataFrame:
    """Add `fitted` and `slope` columns by regressing y on x after two-way demeaning."""
    demeaned_df = _with_demeaned_column(
        _with_demeaned_column(panel_df, x, "net_x"), y, "net_y"
    )
    xx, xy, centered_ss, raw_xx = demeaned_df.selectExpr(
        "sum(net_x * net_x)",
        "sum(net_x * net_y)",
        f"var_pop({x}) * count(1)",
        f"sum({x} * {x})",
    ).first()
    slope = xy / xx if _is_slope_identified(xx, centered_ss, raw_xx) else None
    residual = F.col("net_y") - (slope or 0.0) * F.col("net_x")
    yearly_df = demeaned_df.groupBy("reference_year").agg(
        F.abs(F.avg(residual)).alias("error")
    )
    _log_convergence(slope, yearly_df.agg(F.max("error")).first()[0])
    fitted = (F.col(y) - residual).alias("fitted")
    return demeaned_df.select(
        *panel_df.columns, fitted, F.lit(slope).cast("double").alias("slope")
    )


def _with_demeaned_column(panel_df: DataFrame, column: str, name: str) -> DataFrame:
    """Demean `column` by country and year using conjugate gradients, and add it as `name`."""

    def demean_by_country(expr: str) -> str:
        return f"{expr} - avg({expr}) OVER ({_COUNTRY_WINDOW})"

    with ScratchScope() as scope:
        df = materialize(
            panel_df.selectExpr("*", f"{demean_by_country(column)} AS {name}")
        )
        df, prev_sq_norm = df.withColumn("step", F.lit(0.0)), float("inf")
        while True:
            by_year = df.groupBy("reference_year")
            yearly_df = broadcast_if_small(
                by_year.agg(F.avg(name).alias("mean"), F.expr("count(1) n"))
            )
            sq_norm, max_abs_mean = yearly_df.selectExpr(
                "sum(n * mean * mean)", "max(abs(mean))"
            ).first()
            if max_abs_mean <= TOLERANCE / 100:
                return scope.keep(df.drop("step"))
            direction = F.expr(
                demean_by_country(f"mean + {sq_norm / prev_sq_norm!r}D * step")
            )
            df = materialize(
                df.join(yearly_df, "reference_year").withColumn("step", direction)
            )
            step_size = sq_norm / df.selectExpr("sum(step * step)").first()[0]
            df = df.withColumn(name, F.col(name) - step_size * F.col("step")).drop(
                "mean", "n"
            )
            prev_sq_norm = sq_norm


def _is_slope_identified(residual_ss: float, centered_ss: float, raw_ss: float) -> bool:
    """Return whether the residual sum of squares of x exceeds floating-point rounding error."""
    return residual_ss > 1e-10 * centered_ss + 1e-24 * raw_ss


def _log_convergence(slope: float | None, max_mean_residual: float) -> None:
    converged = max_mean_residual <= TOLERANCE
    log.log(
        logging.INFO if converged else logging.WARNING,
        "fixed effects: converged=%s, slope=%s, largest yearly mean error=%.1e",
        converged,
        slope,
        max_mean_residual,
    )


def _build_year_overlap_matrix(panel_df: DataFrame, years: list[int]) -> np.ndarray:
    """For each pair of years, sum 1 / (years observed) over the countries observed in both."""
    patterns_df = (
        panel_df.groupBy("country_code")
        .agg(F.expr("sort_array(collect_list(reference_year)) AS years"))
        .groupBy("years")
        .agg(F.expr("count(1) / size(years) AS weight"))
    )
    overlap_exprs = (
        F.expr(f"sum(IF(array_contains(years, {year}L), weight, 0))") for year in years
    )
    matrix_df = (
        patterns_df.selectExpr("*", "explode(years) AS year")
        .groupBy("year")
        .agg(*overlap_exprs)
    )
    return np.array(
        [row[1:] for row in sorted(collect_small(matrix_df, MAX_MATRIX_YEARS))]
    )


def _pseudo_inverse(system: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute a pseudo-inverse of `system`, scaling by the yearly row counts in `rows`.

    The system is singular because country and year effects are only identified up to a constant.
    """
    scale = np.sqrt(np.outer(rows, rows))
    eigenvalues, eigenvectors = np.linalg.eigh(system / scale)
    nonzero = eigenvalues > COLLINEARITY_THRESHOLD
    return (
        (eigenvectors[:, nonzero] / eigenvalues[nonzero])
        @ eigenvectors[:, nonzero].T
        / scale
    )
