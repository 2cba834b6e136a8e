"""Named analytical queries over a directory of landed tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carbonpanel.analytics import economy, leaders, profiles, series, sketches, world
from carbonpanel.models.panel import (
    country_years,
    load_enriched_country_years,
    load_country_years,
    get_latest_indicators,
)
from carbonpanel.sources.revisions import apply_revisions, get_latest_revisions
from carbonpanel.sources.tables import (
    CO2_RAW,
    CO2_REVISIONS,
    DEFAULT_RUN_TIME,
    INDICATOR_RECORDS,
    INDICATORS_RAW,
    read_landed,
)


def top_emitters_since_1990(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top emitters and their change in emissions since 1990."""
    return leaders.rank_top_emitters(load_country_years(spark, data_dir))


def top_per_capita_emitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top per-capita emitters and their ratio to the world average."""
    return leaders.rank_top_per_capita(load_country_years(spark, data_dir))


def top_renewable_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries with the highest renewable share each year."""
    return leaders.rank_top_renewable(load_enriched_country_years(spark, data_dir))


def fossil_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's first, latest and overall fossil share, ranked by the latest."""
    return leaders.rank_fossil_shares(load_country_years(spark, data_dir))


def ranking_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the yearly emissions rankings before and after applying pending revisions."""
    current = read_landed(spark, data_dir, CO2_RAW)
    revisions = get_latest_revisions(read_landed(spark, data_dir, CO2_REVISIONS))
    revised = apply_revisions(current, revisions)
    return leaders.compute_rank_changes(country_years(current), country_years(revised))


def yoy_trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each country's year-over-year rises, falls, median change and longest decline."""
    return series.summarize_trends(load_country_years(spark, data_dir))


def yoy_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find year-over-year changes that are outliers among all countries in the same year."""
    return series.find_outlier_changes(load_country_years(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each country's series, where a row-to-row change spans multiple years."""
    return series.find_year_gaps(load_country_years(spark, data_dir))


def emissions_gap_fill(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Fill missing years in each country's series by linear interpolation."""
    return series.interpolate_missing_years(
        load_country_years(spark, data_dir), run_time.year
    )


def cumulative_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's cumulative emissions, five-year rolling mean and running peak."""
    return series.compute_running_stats(read_landed(spark, data_dir, CO2_RAW))


def leading_fuel_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the years when a country's highest-emitting fuel changed between coal, oil and gas."""
    return series.find_fuel_switches(load_country_years(spark, data_dir))


def trade_gap_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's consumption-production gap, with and without unreported years."""
    return economy.compute_trade_gaps(load_country_years(spark, data_dir))


def growth_decoupling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the decoupling of emissions from GDP growth for each country and decade."""
    return economy.compute_decoupling(load_country_years(spark, data_dir))


def emissions_driver_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each yearly change to population, income, energy intensity and carbon intensity."""
    return economy.compute_kaya_decomposition(
        load_enriched_country_years(spark, data_dir)
    )


def sector_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each country's emissions change by sector, with land use reported separately."""
    return economy.compute_sector_changes(load_country_years(spark, data_dir))


def world_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up country emissions to world totals by year and energy profile, with subtotals."""
    return world.aggregate_emissions(load_enriched_country_years(spark, data_dir))


def emissions_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure yearly emissions inequality across the world's population."""
    return world.compute_inequality(load_country_years(spark, data_dir))


def access_emissions_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly correlations between electricity access and emissions."""
    return world.compute_access_correlations(
        load_enriched_country_years(spark, data_dir)
    )


def urbanization_energy_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress per-capita energy use on urbanization for each year."""
    return world.fit_urbanization_regressions(
        load_enriched_country_years(spark, data_dir)
    )


def energy_profile_carried_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill energy profiles so that late reporters are not misclassified as fossil."""
    indicators = get_latest_indicators(read_landed(spark, data_dir, INDICATORS_RAW))
    return profiles.forward_fill_profiles(
        load_country_years(spark, data_dir), indicators
    )


def energy_profile_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's energy profile streaks, along with the preceding profile."""
    return profiles.find_profile_streaks(load_enriched_country_years(spark, data_dir))


def approx_per_capita_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of per-capita emissions for each year and overall."""
    return sketches.estimate_per_capita_quantiles(load_country_years(spark, data_dir))


def approx_country_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's percent rank within each year without sorting."""
    return sketches.estimate_percent_ranks(load_country_years(spark, data_dir))


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's daily distinct countries and its daily and cumulative observations."""
    return sketches.estimate_daily_coverage(
        read_landed(spark, data_dir, INDICATOR_RECORDS)
    )


def approx_most_reloaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countries whose reloads inflate the indicator table and fan out the fact table."""
    return sketches.find_frequent_codes(read_landed(spark, data_dir, INDICATORS_RAW))
