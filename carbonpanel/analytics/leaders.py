"""Country rankings, top-N lists and the impact of revisions on ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonpanel.functions import rules
from carbonpanel.models.definition import GRAIN
from carbonpanel.operators.bounded import broadcast_summary
from carbonpanel.operators.ranking import filter_top_ranked, with_ranks
from carbonpanel.storage.scratch import materialize

TOP_N = 10


def rank_top_emitters(
    country_years: DataFrame, top_n: int = TOP_N, base_year: int = rules.FIRST_YEAR
) -> DataFrame:
    """Return each year's top emitters with their base-year emissions and rank."""
    emissions = materialize(country_years.selectExpr(*GRAIN, "co2_mt"))
    base_co2_col = f"co2_{base_year}_mt"
    base_rank_col = f"rank_{base_year}"
    baseline = with_ranks(
        emissions.filter(f"reference_year = {base_year}"), [], {base_rank_col: "co2_mt"}
    ).selectExpr("country_code", f"co2_mt AS {base_co2_col}", base_rank_col)
    top_ranked = filter_top_ranked(
        emissions, "reference_year", "co2_mt", top_n, "co2_rank"
    )
    return top_ranked.join(baseline, "country_code", "left").selectExpr(
        *GRAIN,
        "co2_rank",
        "co2_mt",
        base_co2_col,
        base_rank_col,
        f"co2_mt - {base_co2_col} AS change_mt",
        f"try_divide(co2_mt - {base_co2_col}, {base_co2_col}) AS change_fraction",
    )


def rank_top_per_capita(country_years: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Compare each year's top per-capita emitters with the population-weighted world average."""
    emissions = materialize(country_years.selectExpr(*GRAIN, "co2_mt", "population"))
    world_averages = emissions.groupBy("reference_year").agg(
        F.expr("sum(co2_mt) / sum(population) * 1e6 AS world_per_capita_t")
    )
    top_ranked = filter_top_ranked(
        emissions,
        "reference_year",
        rules.MEGATONNES_PER_CAPITA,
        top_n,
        "per_capita_rank",
    )
    return top_ranked.join(
        broadcast_summary(world_averages), "reference_year"
    ).selectExpr(
        *GRAIN,
        "per_capita_rank",
        f"{rules.TONNES_PER_CAPITA} AS co2_per_capita_t",
        "world_per_capita_t",
        f"try_divide({rules.TONNES_PER_CAPITA}, world_per_capita_t) AS times_world",
    )


def rank_top_renewable(enriched: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return each year's top countries by renewable share, excluding values outside 0-100."""
    measures = ("renewable_energy_pct", "renewable_electricity_pct", "co2_mt")
    shares = materialize(
        enriched.filter("renewable_energy_pct BETWEEN 0 AND 100").selectExpr(
            *GRAIN, *measures
        )
    )
    country_counts = shares.groupBy("reference_year").agg(
        F.expr("count(1) AS countries_ranked")
    )
    top_ranked = filter_top_ranked(
        shares, "reference_year", "renewable_energy_pct", top_n, "renewable_rank"
    )
    return top_ranked.join(
        broadcast_summary(country_counts), "reference_year"
    ).selectExpr(*GRAIN, "renewable_rank", *measures, "countries_ranked")


def rank_fossil_shares(country_years: DataFrame) -> DataFrame:
    """Compute each country's first, latest and overall fossil share, and rank by the latest."""
    fossil_shares = (
        country_years.filter("co2_mt > 0")
        .groupBy("country_code")
        .agg(
            F.expr("count(1) AS years"),
            F.expr("max(reference_year) AS latest_year"),
            F.expr(f"sum({rules.FOSSIL_CO2}) / sum(co2_mt) AS overall_share"),
            F.expr(f"min_by({rules.FOSSIL_SHARE}, reference_year) AS first_share"),
            F.expr(f"max_by({rules.FOSSIL_SHARE}, reference_year) AS latest_share"),
        )
    )
    return with_ranks(
        materialize(fossil_shares), [], {"dependence_rank": "latest_share"}
    )


def compute_rank_changes(old_panel: DataFrame, new_panel: DataFrame) -> DataFrame:
    """Return the country-years whose emissions or rank differ between two panel snapshots."""
    joined = old_panel.selectExpr(*GRAIN, "co2_mt AS old_co2_mt").join(
        new_panel.selectExpr(*GRAIN, "co2_mt AS new_co2_mt"), GRAIN, "full"
    )
    # A country-year missing from a snapshot ranks last there, so other ranks are unaffected.
    ranked = with_ranks(
        materialize(joined),
        ["reference_year"],
        {"old_rank": "old_co2_mt", "new_rank": "new_co2_mt"},
    )
    return (
        ranked.selectExpr(
            *joined.columns,
            "nvl2(old_co2_mt, old_rank, NULL) AS old_rank",
            "nvl2(new_co2_mt, new_rank, NULL) AS new_rank",
        )
        .filter("old_co2_mt IS DISTINCT FROM new_co2_mt OR old_rank != new_rank")
        .selectExpr("*", "old_rank - new_rank AS places_up")
    )
