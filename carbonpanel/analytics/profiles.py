"""Energy profiles over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonpanel.functions.rules import energy_profile
from carbonpanel.models.definition import GRAIN
from carbonpanel.models.panel import COUNTRY_WINDOW, with_prior_row

MAX_FORWARD_FILL_YEARS = 5


def forward_fill_profiles(
    country_years: DataFrame,
    indicators: DataFrame,
    max_age: int = MAX_FORWARD_FILL_YEARS,
) -> DataFrame:
    """Classify each country-year by its renewable share, forward-filled up to `max_age` years.

    This is an as-of join, implemented as a full outer join and a lookback window per country.
    """
    reported_shares = indicators.filter("renewable_energy_pct IS NOT NULL").selectExpr(
        *GRAIN, "struct(reference_year AS source_year, renewable_energy_pct) AS share"
    )
    latest_share = (
        f"last(share) IGNORE NULLS OVER ({COUNTRY_WINDOW} RANGE {max_age} PRECEDING)"
    )
    profile = energy_profile("share.renewable_energy_pct")
    return (
        country_years.selectExpr(*GRAIN, "true AS in_panel")
        .join(reported_shares, GRAIN, "full")
        .selectExpr(*GRAIN, "in_panel", f"{latest_share} AS share")
        .filter("in_panel")
        .selectExpr(
            *GRAIN, "share.*", f"nvl2(share, {profile}, 'unknown') AS energy_profile"
        )
    )


def find_profile_streaks(enriched: DataFrame) -> DataFrame:
    """Find each country's streaks of consecutive years with the same energy profile."""
    continues_streak = "follows_prior AND energy_profile = prior.energy_profile"
    streak_start = (
        f"max(IF({continues_streak}, NULL, reference_year)) OVER ({COUNTRY_WINDOW})"
    )
    streak_window = "PARTITION BY country_code ORDER BY from_year"
    return (
        with_prior_row(enriched, "energy_profile")
        .selectExpr("*", f"{streak_start} AS from_year")
        .groupBy("country_code", "from_year", "energy_profile")
        .agg(
            F.expr("max(reference_year) AS to_year"),
            F.expr("count_if(renewable_energy_pct IS NULL) AS defaulted_years"),
        )
        .selectExpr(
            "country_code",
            "from_year",
            "to_year",
            "energy_profile",
            f"lag(energy_profile) OVER ({streak_window}) AS previous_profile",
            "defaulted_years",
            f"lead(from_year) OVER ({streak_window}) IS NULL AS is_current",
        )
    )
