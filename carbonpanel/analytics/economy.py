"""Economic analyses of emissions: trade gaps, GDP decoupling and change attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonpanel.functions import rules
from carbonpanel.models.definition import GRAIN
from carbonpanel.models.panel import with_prior_row

# The Kaya identity: the product of these four factors is a country's CO2.
_KAYA_FACTORS = {
    "population": "population",
    "income": "gdp_usd / population",
    "energy_intensity": "energy_use_per_capita_kgoe * population / gdp_usd",
    "carbon_intensity": "try_divide(co2_mt, energy_use_per_capita_kgoe * population)",
}


def compute_trade_gaps(country_years: DataFrame) -> DataFrame:
    """Compare consumption and production CO2 per country, with and without unreported years."""
    is_reported = "consumption_co2_mt IS NOT NULL"
    measures = {
        "production_mt": f"IF({is_reported}, co2_mt, NULL)",
        "consumption_mt": "consumption_co2_mt",
        "gap_mt": "consumption_co2_mt - co2_mt",
        "mart_gap_mt": rules.TRADE_GAP,
    }
    # Round to the nearest tonne so that summation order cannot misclassify a balanced country.
    totals = country_years.groupBy("country_code").agg(
        F.expr(f"count_if({is_reported}) AS years_reported"),
        F.expr(f"count_if(NOT {is_reported}) AS years_missing"),
        *(F.expr(f"round(sum({sql}), 6) AS {name}") for name, sql in measures.items()),
    )
    return totals.selectExpr(
        "*",
        """CASE sign(gap_mt)
               WHEN 1 THEN 'net_importer' WHEN -1 THEN 'net_exporter' WHEN 0 THEN 'balanced'
               ELSE 'unknown'
           END AS trade_role""",
    )


def compute_decoupling(country_years: DataFrame) -> DataFrame:
    """Classify the decoupling of emissions from GDP growth for each country and decade."""

    def growth_sql(column: str) -> str:
        return (
            f"max_by({column}, reference_year) / min_by({column}, reference_year) - 1"
        )

    decades = (
        country_years.filter("co2_mt > 0 AND gdp_usd > 0")
        .groupBy(
            "country_code", F.expr("reference_year - reference_year % 10 AS decade")
        )
        .agg(
            F.expr("min(reference_year) AS from_year"),
            F.expr("max(reference_year) AS to_year"),
            F.expr(f"{growth_sql('gdp_usd')} AS gdp_growth"),
            F.expr(f"{growth_sql('co2_mt')} AS co2_growth"),
        )
    )
    return decades.filter("from_year < to_year").selectExpr(
        "*",
        """CASE
               WHEN gdp_growth <= 0 THEN 'no_growth'
               WHEN co2_growth < 0 THEN 'absolute'
               WHEN co2_growth < gdp_growth THEN 'relative'
               ELSE 'coupled'
           END AS decoupling""",
    )


def compute_kaya_decomposition(enriched: DataFrame) -> DataFrame:
    """Decompose each yearly change into Kaya factors using the logarithmic mean Divisia index.

    LMDI (Ang, 2005) leaves no residual: the four effects sum to the total change.
    """
    factors = enriched.filter(
        "co2_mt > 0 AND gdp_usd > 0 AND energy_use_per_capita_kgoe > 0"
    ).selectExpr(
        *GRAIN, "co2_mt", *(f"{sql} AS {name}" for name, sql in _KAYA_FACTORS.items())
    )
    log_mean = (
        "coalesce(try_divide(co2_mt - prior.co2_mt, ln(co2_mt / prior.co2_mt)), co2_mt)"
    )
    return (
        with_prior_row(factors, "co2_mt", *_KAYA_FACTORS)
        .filter("follows_prior")
        .selectExpr(
            *GRAIN,
            "co2_mt - prior.co2_mt AS change_mt",
            *(
                f"{log_mean} * ln(try_divide({name}, prior.{name})) AS {name}_effect_mt"
                for name in _KAYA_FACTORS
            ),
        )
    )


def compute_sector_changes(country_years: DataFrame) -> DataFrame:
    """Compare first- and last-year CO2 by sector for countries with at least two years of data.

    `unattributed` is the total minus the named sectors. Land use is not part of the total.
    """
    sectors_in_total = (*rules.FUELS, "other_industry")
    sector_cols = {
        sector: f"{sector}_co2_mt" for sector in (*sectors_in_total, "land_use_change")
    }
    residual = " - ".join(["co2_mt", *map(rules.fuel_amount, sectors_in_total)])
    year_struct = (
        f"struct(reference_year, {', '.join(sector_cols.values())}, {residual} AS rest)"
    )
    endpoints = country_years.groupBy("country_code").agg(
        F.expr(f"min({year_struct}) AS first"), F.expr(f"max({year_struct}) AS last")
    )
    columns = sector_cols | {"unattributed": "rest"}
    stack_args = ", ".join(
        f"'{name}', first.{col}, last.{col}" for name, col in columns.items()
    )
    return (
        endpoints.filter("first.reference_year < last.reference_year")
        .selectExpr(
            "*", f"stack({len(columns)}, {stack_args}) AS (sector, earlier, later)"
        )
        .selectExpr(
            "country_code",
            "sector",
            "first.reference_year AS from_year",
            "last.reference_year AS to_year",
            "round(coalesce(earlier, 0), 6) AS from_mt",
            "round(coalesce(later, 0), 6) AS to_mt",
            "round(coalesce(later, 0) - coalesce(earlier, 0), 6) AS change_mt",
            "sector != 'unattributed' AND later - earlier IS NOT NULL AS both_reported",
        )
    )
