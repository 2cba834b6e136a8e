"""Time series analyses of country emissions: trends, gaps, peaks, fuel switches and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonpanel.functions import rules
from carbonpanel.models.definition import GRAIN
from carbonpanel.models.panel import COUNTRY_WINDOW, with_prior_row
from carbonpanel.operators.bounded import broadcast_summary
from carbonpanel.operators.merging import max_per_key
from carbonpanel.operators.ranking import compute_exact_medians
from carbonpanel.storage.scratch import materialize

# Modified z-score (Iglewicz and Hoaglin): the factor scales a median absolute deviation
# to a standard deviation, and an absolute score above the threshold marks an outlier.
MAD_TO_SIGMA = 1.4826
OUTLIER_THRESHOLD = 3.5

_YEARLY_CHANGE = "IF(follows_prior AND prior.co2_mt > 0, (co2_mt - prior.co2_mt) / prior.co2_mt, NULL)"


def summarize_trends(country_years: DataFrame) -> DataFrame:
    """Summarize each country's year-over-year rises, falls, median change and longest decline."""
    changes = with_prior_row(country_years, "co2_mt").selectExpr(
        *GRAIN,
        "follows_prior",
        "follows_prior AND co2_mt > prior.co2_mt AS rose",
        "follows_prior AND co2_mt < prior.co2_mt AS fell",
        f"{_YEARLY_CHANGE} AS change",
    )
    decline_start = f"max(IF(fell, NULL, reference_year)) OVER ({COUNTRY_WINDOW})"
    return (
        changes.selectExpr("*", f"reference_year - {decline_start} AS years_falling")
        .groupBy("country_code")
        .agg(
            F.expr("count_if(follows_prior) AS pairs"),
            F.expr("count_if(rose) AS rises"),
            F.expr("count_if(fell) AS falls"),
            F.expr("median(change) AS median_change_fraction"),
            F.expr("max(years_falling) AS longest_decline"),
        )
    )


def find_year_gaps(country_years: DataFrame) -> DataFrame:
    """Find the ranges of missing years within each country's series."""
    return (
        with_prior_row(country_years, "co2_mt")
        .filter("prior IS NOT NULL AND NOT follows_prior")
        .selectExpr(
            "country_code",
            "prior.reference_year + 1 AS gap_from",
            "reference_year - 1 AS gap_to",
            "reference_year - prior.reference_year - 1 AS missing_years",
            "prior.co2_mt AS co2_before_mt",
            "co2_mt AS co2_after_mt",
        )
    )


def interpolate_missing_years(country_years: DataFrame, last_year: int) -> DataFrame:
    """Return each series up to `last_year`, with interior gaps filled by linear interpolation."""
    measures = ("co2_mt", "population")
    year_range = (
        "sequence(coalesce(prior.reference_year + 1, reference_year), reference_year)"
    )
    weight = "(year - prior.reference_year) / (reference_year - prior.reference_year)"
    return (
        with_prior_row(
            country_years.filter(f"reference_year <= {last_year}"), *measures
        )
        .selectExpr("*", f"explode({year_range}) AS year")
        .selectExpr(
            "country_code",
            "year AS reference_year",
            *(
                f"""IF(year = reference_year, {name},
                       prior.{name} + ({name} - prior.{name}) * {weight}) AS {name}"""
                for name in measures
            ),
            "year < reference_year AS is_filled",
        )
    )


def compute_running_stats(co2_raw: DataFrame) -> DataFrame:
    """Compute the running total, five-year mean and peak over each country's full history."""
    valid_rows = co2_raw.filter(
        f"{rules.is_country('iso_code')} AND year IS NOT NULL AND co2 >= 0"
    )
    emissions = max_per_key(
        valid_rows.selectExpr(
            "iso_code AS country_code", "year AS reference_year", "co2 AS co2_mt"
        ),
        GRAIN,
    )
    five_year_window = f"{COUNTRY_WINDOW} RANGE 4 PRECEDING"
    return emissions.selectExpr(
        "*",
        f"sum(co2_mt) OVER ({COUNTRY_WINDOW}) AS cumulative_mt",
        f"avg(co2_mt) OVER ({five_year_window}) AS five_year_mean_mt",
        f"count(1) OVER ({five_year_window}) AS years_in_mean",
        f"max(co2_mt) OVER ({COUNTRY_WINDOW}) AS peak_mt",
        f"min_by(reference_year, (-co2_mt, reference_year)) OVER ({COUNTRY_WINDOW}) AS peak_year",
    ).selectExpr("*", "try_divide(peak_mt - co2_mt, peak_mt) AS below_peak_fraction")


def find_fuel_switches(country_years: DataFrame) -> DataFrame:
    """Find the years when a country's highest-emitting fuel changed; FUELS order breaks ties."""
    amounts = {fuel: rules.fuel_amount(fuel) for fuel in rules.FUELS}
    when_clauses = " ".join(
        f"WHEN {amount} THEN '{fuel}'" for fuel, amount in amounts.items()
    )
    dominant_fuels = (
        country_years.selectExpr(
            "*", f"greatest({', '.join(amounts.values())}) AS largest"
        )
        .filter("largest > 0")
        .selectExpr("*", f"CASE largest {when_clauses} END AS fuel")
    )
    return (
        with_prior_row(dominant_fuels, "fuel")
        .filter("fuel != prior.fuel")
        .selectExpr(
            *GRAIN,
            "prior.reference_year AS previous_year",
            "prior.fuel AS from_fuel",
            "fuel AS to_fuel",
            f"{rules.share_of_co2('largest')} AS to_share",
        )
    )


def find_outlier_changes(
    country_years: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Find outlier year-over-year changes by modified z-score across countries in each year."""

    def with_median(df: DataFrame, value_sql: str, output_col: str) -> DataFrame:
        medians = compute_exact_medians(df, "reference_year", value_sql, output_col)
        return df.join(broadcast_summary(medians), "reference_year")

    changes = materialize(
        with_prior_row(country_years, "co2_mt")
        .selectExpr(*GRAIN, f"{_YEARLY_CHANGE} AS change_fraction")
        .filter("change_fraction IS NOT NULL")
    )
    changes_with_median = with_median(changes, "change_fraction", "year_median")
    return (
        with_median(
            changes_with_median, "abs(change_fraction - year_median)", "year_mad"
        )
        .selectExpr(
            *changes.columns,
            "year_median",
            "year_mad",
            f"try_divide(change_fraction - year_median, {MAD_TO_SIGMA}D * year_mad) AS score",
        )
        .filter(f"abs(score) > {threshold}")
    )
