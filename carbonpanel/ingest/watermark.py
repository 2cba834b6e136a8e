"""Compute watermarks to determine the year range of the next indicator load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonpanel.functions.rules import FIRST_YEAR

INITIAL_WATERMARK = FIRST_YEAR - 1
FULL, APPEND, SKIP = "full", "append", "skip"


@dataclass(frozen=True)
class LoadPlan:
    """Plan for the next load. `watermark` is the minimum of each country's latest loaded year."""

    watermark: int
    countries: int
    slowest_countries: int
    current_year: int

    @property
    def mode(self) -> str:
        """The load mode. Only completed years are published, so last year's data is up to date."""
        if self.watermark >= self.current_year - 1:
            return SKIP
        return FULL if self.watermark == INITIAL_WATERMARK else APPEND

    @property
    def years(self) -> tuple[int, int] | None:
        """The inclusive year range to load, or None if the load is skipped."""
        return None if self.mode == SKIP else (self.watermark + 1, self.current_year)


def get_country_watermarks(indicators_raw: DataFrame) -> DataFrame:
    """Return the latest loaded year for each country code as `last_year`."""
    return indicators_raw.groupBy("country_code").agg(F.expr("max(year) AS last_year"))


def plan_load(indicators_raw: DataFrame, current_year: int) -> LoadPlan:
    """Plan a load starting after the lowest country watermark, so no country misses a year."""
    countries_by_year = (
        get_country_watermarks(indicators_raw).groupBy("last_year").count()
    )
    summary = countries_by_year.selectExpr(
        "min(last_year) AS lowest",
        "min_by(count, last_year) AS at_lowest",
        f"coalesce(sum(count) FILTER (WHERE last_year = {INITIAL_WATERMARK}), 0) AS at_default",
        "coalesce(sum(count), 0) AS countries",
    ).first()
    if summary.lowest in (None, 0):
        return LoadPlan(
            INITIAL_WATERMARK, summary.countries, summary.at_default, current_year
        )
    return LoadPlan(summary.lowest, summary.countries, summary.at_lowest, current_year)


def describe_next_load(indicators_raw: DataFrame, current_year: int) -> DataFrame:
    """Return the load plan as a single row, with the count of existing rows in its year range."""
    plan = plan_load(indicators_raw, current_year)
    from_year, to_year = plan.years or ("NULL", "NULL")
    return indicators_raw.filter(f"year BETWEEN {from_year} AND {to_year}").selectExpr(
        f"{plan.watermark}L AS watermark",
        f"{plan.countries}L AS countries",
        f"{plan.slowest_countries}L AS slowest_countries",
        f"'{plan.mode}' AS load_mode",
        f"CAST({from_year} AS BIGINT) AS from_year",
        f"CAST({to_year} AS BIGINT) AS to_year",
        "count(1) AS stored_rows_in_range",
    )
