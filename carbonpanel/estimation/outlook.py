"""Forecasts of emissions per country and of country counts per energy profile."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonpanel.functions.rules import ENERGY_PROFILES, clip
from carbonpanel.models.definition import GRAIN
from carbonpanel.models.panel import COUNTRY_WINDOW, with_prior_row
from carbonpanel.operators.bounded import collect_small, create_small_df

FORECAST_CUTOFF = 2019
FORECAST_YEARS = 5
MIN_HISTORY_YEARS = 5
PROJECTION_YEARS = 30

# Yearly growth rates are exponentially weighted by age and clipped to a band around the country's
# median rate. The resulting trend is capped, then damped for each forecast year.
_WEIGHT_DECAY = 0.93
_STEP_TOLERANCE = 0.1
_MAX_GROWTH = 0.25
_DAMPING = 0.98


def forecast_emissions(
    country_years_df: DataFrame,
    cutoff: int = FORECAST_CUTOFF,
    horizon: int = FORECAST_YEARS,
) -> DataFrame:
    """Forecast each country's emissions after `cutoff` with a damped trend and join the actuals.

    The trend is a weighted mean of yearly log growth, clipped to limit the influence of outliers.
    The forecast starts from the latest observation, unless it is an outlier relative to both of
    the previous two.
    """
    start_year = cutoff + 1
    end_year = cutoff + horizon
    trends_df = _estimate_trends(
        country_years_df.filter(f"co2_mt > 0 AND reference_year <= {cutoff}")
    )
    actuals_df = country_years_df.filter(
        f"reference_year BETWEEN {start_year} AND {end_year}"
    )
    log_level = f"IF(abs(ln(baseline_mt) - consensus) > {_MAX_GROWTH}D, consensus, ln(baseline_mt))"
    damped_years = (
        f"(1 - pow({_DAMPING}D, reference_year - last_year)) / (1 - {_DAMPING}D)"
    )
    return (
        trends_df.selectExpr(
            "*", f"explode(sequence({start_year}L, {end_year}L)) AS reference_year"
        )
        .join(actuals_df.selectExpr(*GRAIN, "co2_mt AS actual_mt"), GRAIN, "left")
        .selectExpr(
            *GRAIN,
            "baseline_mt",
            "actual_mt",
            f"exp({log_level} + growth * {damped_years}) AS forecast_mt",
        )
    )


def project_profiles(
    enriched_df: DataFrame, horizon: int = PROJECTION_YEARS
) -> DataFrame:
    """Project the expected country count per energy profile and year with a Markov chain.

    Spark counts the transitions between consecutive years and each country's latest profile. The
    chain is then iterated on the driver using those few counts.
    """
    labeled_df = enriched_df.filter("renewable_energy_pct IS NOT NULL")
    counts_df = (
        with_prior_row(labeled_df, "energy_profile")
        .selectExpr(
            "IF(follows_prior, prior.energy_profile, NULL) AS origin",
            "energy_profile",
            f"lead(reference_year) OVER ({COUNTRY_WINDOW}) IS NULL AS is_latest",
        )
        .groupBy("origin", "energy_profile", "is_latest")
        .count()
    )
    state_index = ENERGY_PROFILES.index
    transition_counts = np.zeros((len(ENERGY_PROFILES), len(ENERGY_PROFILES)))
    country_counts = np.zeros(len(ENERGY_PROFILES))
    for prev_profile, profile, is_latest, count in collect_small(counts_df):
        country_counts[state_index(profile)] += count * is_latest
        if prev_profile:
            transition_counts[state_index(prev_profile), state_index(profile)] += count
    # Treat a profile with no observed outgoing or self-transitions as an absorbing state.
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    rows = []
    for years_ahead in range(horizon + 1):
        rows += [
            (years_ahead, profile, country_counts[state_index(profile)])
            for profile in ENERGY_PROFILES
        ]
        country_counts = country_counts @ transition_matrix
    schema = "years_ahead INT, energy_profile STRING, expected_countries DOUBLE"
    return create_small_df(enriched_df.sparkSession, rows, schema)


def _estimate_trends(history_df: DataFrame) -> DataFrame:
    """Return each country's latest value, growth rate and robust log level.

    The level (`consensus`) is the trend-adjusted median of the last three log observations.
    """
    over_country = "OVER (PARTITION BY country_code)"
    weight = f"pow({_WEIGHT_DECAY}D, age)"
    clipped_growth = f"(usual + {clip('coalesce(step - usual, 0)', -_STEP_TOLERANCE, _STEP_TOLERANCE)})"
    mean_growth = f"sum({weight} * {clipped_growth}) {over_country} / sum({weight}) {over_country}"
    return (
        with_prior_row(history_df, "co2_mt")
        .selectExpr(
            *GRAIN,
            "co2_mt",
            "(ln(co2_mt) - ln(prior.co2_mt)) / (reference_year - prior.reference_year) AS step",
            f"max(reference_year) {over_country} - reference_year AS age",
            f"row_number() OVER ({COUNTRY_WINDOW} DESC) AS recency",
        )
        .selectExpr("*", f"median(step) {over_country} AS usual")
        .selectExpr("*", f"{clip(mean_growth, -_MAX_GROWTH, _MAX_GROWTH)} AS growth")
        .groupBy("country_code", "growth")
        .agg(
            F.expr("count(1) AS observed"),
            F.expr("max(reference_year) AS last_year"),
            F.expr("max_by(co2_mt, reference_year) AS baseline_mt"),
            F.expr(
                "median(ln(co2_mt) + growth * age) FILTER (WHERE recency <= 3) AS consensus"
            ),
        )
        .filter(f"observed >= {MIN_HISTORY_YEARS}")
    )
