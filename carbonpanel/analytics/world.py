"""Yearly cross-country analyses: totals, inequality, correlations and regressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonpanel.functions import rules
from carbonpanel.operators.bounded import broadcast_summary
from carbonpanel.operators.ranking import with_weighted_ranks
from carbonpanel.storage.scratch import materialize


def aggregate_emissions(enriched: DataFrame) -> DataFrame:
    """Aggregate emissions by year and energy profile, labelling subtotals over either as 'all'.

    Countries are unique within a year. Only the all-year totals need a distinct country count,
    so only those are pre-aggregated by country.
    """
    year = "reference_year"
    profile = "energy_profile"
    code = "country_code"
    measures = {
        "country_years": "1L",
        "co2_mt": "co2_mt",
        "fossil_co2_mt": rules.FOSSIL_CO2,
        "population": "population",
    }
    grouping_sets = [[year, profile], [year], [profile, code], [code]]
    totals = (
        enriched.groupingSets(grouping_sets, year, profile, code)
        .agg(*(F.expr(f"sum({sql}) AS {name}") for name, sql in measures.items()))
        .groupBy(year, profile)
        .agg(
            F.expr(f"sum(nvl2({year}, country_years, 1)) AS countries"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )
    return totals.selectExpr(
        "coalesce(CAST(reference_year AS STRING), 'all') AS period",
        "coalesce(energy_profile, 'all') AS energy_profile",
        "country_years",
        "countries",
        "co2_mt",
        "fossil_co2_mt",
        f"{rules.TONNES_PER_CAPITA} AS co2_per_capita_t",
    )


def compute_inequality(country_years: DataFrame) -> DataFrame:
    """Compute the yearly population-weighted Gini and the top 10% and bottom 50% emissions shares.

    The pairwise Gini sum needs no self-join: each country's emissions are weighted by the
    population with lower per-capita emissions minus the population with higher ones.
    """
    emissions = materialize(
        country_years.filter("co2_mt >= 0").selectExpr(
            "reference_year", "co2_mt", "population"
        )
    )
    world_population = emissions.groupBy("reference_year").agg(
        F.expr("sum(population) AS people")
    )
    ranked = with_weighted_ranks(
        emissions,
        ["reference_year"],
        {"place": rules.MEGATONNES_PER_CAPITA},
        weight="population",
    ).join(broadcast_summary(world_population), "reference_year")

    def share_sql(fraction: float, preceding_pop: str) -> str:
        overlap = f"least(1, greatest(0, ({fraction}D * people - {preceding_pop}) / place.tied))"
        return f"try_divide(sum(co2_mt * {overlap}), sum(co2_mt))"

    pop_below = "(people - place.above - place.tied)"
    return ranked.groupBy("reference_year").agg(
        F.expr("count(1) AS countries"),
        F.expr(
            f"try_divide(sum(co2_mt * ({pop_below} - place.above) / people), sum(co2_mt)) AS gini"
        ),
        F.expr(f"{share_sql(0.1, 'place.above')} AS top_tenth_share"),
        F.expr(f"{share_sql(0.5, pop_below)} AS bottom_half_share"),
    )


def compute_access_correlations(enriched: DataFrame) -> DataFrame:
    """Compute yearly Pearson and Spearman correlations between electricity access and emissions."""
    observations = materialize(
        enriched.filter("electricity_access_pct IS NOT NULL").selectExpr(
            "reference_year",
            "electricity_access_pct AS access",
            "co2_mt",
            f"{rules.MEGATONNES_PER_CAPITA} AS per_capita",
        )
    )
    rank_cols = {"by_access": "access", "by_per_capita": "per_capita"}
    average_ranks = (f"{name}.above + ({name}.tied + 1) / 2" for name in rank_cols)
    return (
        with_weighted_ranks(observations, ["reference_year"], rank_cols)
        .groupBy("reference_year")
        .agg(
            F.expr("count(1) AS countries"),
            F.expr(f"{_correlation_sql('access', 'co2_mt')} AS corr_total"),
            F.expr(f"{_correlation_sql('access', 'per_capita')} AS corr_per_capita"),
            F.expr(f"{_correlation_sql(*average_ranks)} AS rank_corr_per_capita"),
        )
    )


def fit_urbanization_regressions(enriched: DataFrame) -> DataFrame:
    """Fit a least-squares regression of per-capita energy use on urbanization for each year."""
    observations = enriched.selectExpr(
        "reference_year", "urban_population_pct AS x", "energy_use_per_capita_kgoe AS y"
    ).filter("x IS NOT NULL AND y IS NOT NULL")
    regressions = observations.groupBy("reference_year").agg(
        F.expr("count(1) AS countries"),
        F.expr("avg(x) AS mean_urban_pct"),
        F.expr("avg(y) AS mean_energy_kgoe"),
        F.expr(f"{_correlation_sql('x', 'y')} AS correlation"),
        F.expr(
            f"IF({_has_variance_sql('x')}, try_divide(covar_pop(x, y), var_pop(x)), NULL) AS slope"
        ),
    )
    return regressions.selectExpr(
        "*", "mean_energy_kgoe - slope * mean_urban_pct AS intercept"
    )


def _has_variance_sql(value_sql: str) -> str:
    """Build an exact nonzero-variance check; rounding can give a constant a nonzero variance."""
    return f"min({value_sql}) < max({value_sql})"


def _correlation_sql(x: str, y: str) -> str:
    """Build Pearson correlation SQL that is null if either side is constant (`corr` raises)."""
    ratio = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"IF({_has_variance_sql(x)} AND {_has_variance_sql(y)}, {ratio}, NULL)"
