"""Query entry points that run the statistical models on a directory of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbonpanel.estimation import (
    fixed_effects,
    linear,
    missing,
    outlook,
    robust,
    similarity,
)
from carbonpanel.models.panel import load_enriched_country_years, load_country_years


def per_capita_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress emissions per capita on income, renewables, electricity access and urbanization."""
    return linear.regress_per_capita_emissions(
        load_enriched_country_years(spark, data_dir)
    )


def urbanization_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress energy use on urbanization with country and year fixed effects."""
    return fixed_effects.regress_energy_on_urbanization(
        load_enriched_country_years(spark, data_dir)
    )


def robust_income_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly income elasticity of emissions per capita, robust to outliers."""
    return robust.estimate_income_elasticities(load_country_years(spark, data_dir))


def emissions_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's emissions for five years after a cutoff, alongside the actuals."""
    return outlook.forecast_emissions(load_country_years(spark, data_dir))


def energy_profile_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the number of countries per energy profile from historical transition rates."""
    return outlook.project_profiles(load_enriched_country_years(spark, data_dir))


def peer_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's five nearest peers by energy, development and emissions per capita."""
    return similarity.find_nearest_peers(load_enriched_country_years(spark, data_dir))


def fuel_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster countries by their mix of coal, oil and gas."""
    return similarity.cluster_fuel_mixes(load_country_years(spark, data_dir))


def energy_profile_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each country-year's energy profile, even where the renewable share is missing."""
    predictions_df, _ = missing.classify_profiles(
        load_enriched_country_years(spark, data_dir)
    )
    return predictions_df


def consumption_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate consumption-based emissions and use them to impute missing trade gaps."""
    predictions_df, _ = missing.impute_consumption(load_country_years(spark, data_dir))
    return predictions_df
