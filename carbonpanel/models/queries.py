"""Query entry points that publish a model to a sandbox warehouse and read it back."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carbonpanel.ingest.landed import create_sandbox_warehouse
from carbonpanel.models import graph, intermediate, marts, staging
from carbonpanel.models.definition import TableModel, ViewModel
from carbonpanel.models.panel import publish_panel
from carbonpanel.plans.build import build_models
from carbonpanel.sources.tables import DEFAULT_RUN_TIME
from carbonpanel.storage.warehouse import Warehouse


def stg_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CO2 staging view: countries from 1990 on, with columns renamed and cast."""
    return _publish_and_read_view(spark, data_dir, staging.STG_CO2)


def stg_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicators staging view."""
    return _publish_and_read_view(spark, data_dir, staging.STG_INDICATORS)


def int_co2_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emissions by source, with shares, the fossil total and the trade gap."""
    return _publish_and_read_view(spark, data_dir, intermediate.INT_CO2_BY_SOURCE)


def int_countries_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly country profiles from both sources, with GDP per capita and an energy class."""
    return _publish_and_read_view(spark, data_dir, intermediate.INT_COUNTRIES_PROFILE)


def fct_co2_emissions(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the central fact table: profile and emissions by source per country and year."""
    return _publish_and_read_mart(spark, data_dir, marts.FCT_CO2_EMISSIONS, run_time)


def fct_emissions_trend(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each country's change in emissions and fossil share between consecutive fact rows."""
    return _publish_and_read_mart(spark, data_dir, marts.FCT_EMISSIONS_TREND, run_time)


def fct_country_ranking(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return yearly country rankings by emissions, emissions per capita and fossil share."""
    return _publish_and_read_mart(spark, data_dir, marts.FCT_COUNTRY_RANKING, run_time)


def dim_country(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each country's most recent profile."""
    return _publish_and_read_mart(spark, data_dir, marts.DIM_COUNTRY, run_time)


def country_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one row per country and year, with emissions and all five indicators."""
    return publish_panel(
        create_sandbox_warehouse(spark, data_dir, *graph.SOURCES)
    ).read()


def _publish_and_read_view(
    spark: SparkSession, data_dir: str, model: ViewModel
) -> DataFrame:
    warehouse = create_sandbox_warehouse(
        spark, data_dir, *graph.get_upstream_sources(model.name)
    )
    build_models(warehouse, DEFAULT_RUN_TIME, f"+{model.name}")
    return model.relation(warehouse).read()


def _publish_and_read_mart(
    spark: SparkSession, data_dir: str, model: TableModel, run_time: datetime
) -> DataFrame:
    """Publish and read a single mart. Its upstream models are computed but not published."""
    table = model.relation(Warehouse.sandbox(spark))
    table.replace(graph.load_model_frames(spark, data_dir, run_time).rows(model.name))
    return table.read()
