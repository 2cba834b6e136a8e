"""Streaming queries over CO2 revisions. State holds the latest revision per country and year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carbonpanel.functions import rules
from carbonpanel.models.definition import GRAIN
from carbonpanel.models.panel import HAS_FACT, get_latest_indicators
from carbonpanel.models.staging import IS_STAGED_CO2, STAGED_CO2_COLUMNS, STG_CO2
from carbonpanel.operators.merging import max_per_key, last_row_per_key
from carbonpanel.sources.revisions import REVISION_ORDER
from carbonpanel.sources.tables import CO2_RAW, INDICATORS_RAW
from carbonpanel.storage.relations import CommitMarker
from carbonpanel.storage.scratch import materialize
from carbonpanel.storage.warehouse import LIVE, RAW, Warehouse
from carbonpanel.streaming.buckets import BucketedTable
from carbonpanel.streaming.keyed import DELETED, KeyedTable
from carbonpanel.streaming.runtime import update_stream

REVISED_FACTS = "revised_facts"
YEARLY_TOTALS = "yearly_totals"
LATEST_SHARES = "latest_renewable_shares"
CURRENT_FIGURES = "current_figures"
SUBTOTALS = "yearly_subtotals"


def keep_revised_facts(
    warehouse: Warehouse, revisions: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert a fact row per revised key into REVISED_FACTS, deleting those that no longer qualify.

    The latest renewable shares are computed once per version of the raw indicator table.
    """
    facts_table = KeyedTable(warehouse, REVISED_FACTS, ["emission_id"])
    indicators_table = warehouse.table(RAW, INDICATORS_RAW)
    shares_table = BucketedTable(warehouse, LATEST_SHARES, GRAIN)

    def write_batch(batch_df: DataFrame, mark: CommitMarker) -> None:
        changed_df = materialize(batch_df, warehouse.spark)
        if not shares_table.table.has_mark(version := indicators_table.version_mark()):
            latest_shares_df = get_latest_indicators(indicators_table.read()).select(
                *GRAIN, "renewable_energy_pct"
            )
            shares_table.replace(latest_shares_df, mark=version)
        shares_df = shares_table.read(shares_table.touched_by(changed_df))
        facts_df = changed_df.join(shares_df, GRAIN, "left").selectExpr(
            f"{rules.EMISSION_ID} AS emission_id",
            *GRAIN,
            "revision_id",
            "co2_mt",
            f"{rules.GDP_PER_CAPITA} AS gdp_per_capita_usd",
            f"{rules.FOSSIL_SHARE} AS fossil_share",
            f"{rules.energy_profile('renewable_energy_pct')} AS energy_profile",
            f"withdrawn OR ({HAS_FACT}) IS NOT TRUE AS {DELETED}",
        )
        facts_table.apply(facts_df, mark)

    fuel_columns = (f"{fuel}_co2_mt" for fuel in rules.FUELS)
    latest_revisions_df = _stage_latest_revisions(
        revisions, "population", "gdp_usd", "co2_mt", *fuel_columns
    )
    return update_stream(
        warehouse, REVISED_FACTS, latest_revisions_df, write_batch, interval
    )


def keep_yearly_totals(
    warehouse: Warehouse, revisions: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain each year's total and top emitter in YEARLY_TOTALS, seeded from the raw table.

    A max aggregate does not support retractions, so subtotals are stored per year and country
    bucket, and each batch recomputes them for the affected buckets.
    """
    emissions_table = BucketedTable(warehouse, CURRENT_FIGURES, ["country_code"])
    if not emissions_table.table.exists():
        staged_df = STG_CO2.apply(warehouse.table(RAW, CO2_RAW).read())
        initial_df = max_per_key(staged_df.selectExpr(*GRAIN, "co2_mt"), GRAIN)
        emissions_table.replace(initial_df.selectExpr("*", "false AS is_revised"))
    subtotals_table = warehouse.table(LIVE, SUBTOTALS)
    if not subtotals_table.exists():
        subtotals_table.replace(
            _compute_bucket_subtotals(
                emissions_table.table.read(), emissions_table.bucket
            )
        )
    totals_table = KeyedTable(warehouse, YEARLY_TOTALS, ["reference_year"])

    def write_batch(batch_df: DataFrame, mark: CommitMarker) -> None:
        changed_df = materialize(
            batch_df.selectExpr("*", "true AS is_revised"), warehouse.spark
        )
        affected_buckets = emissions_table.touched_by(changed_df)
        unchanged_df = emissions_table.read(affected_buckets).join(
            changed_df, GRAIN, "left_anti"
        )
        emissions_table.replace(unchanged_df.unionByName(changed_df), affected_buckets)
        other_subtotals_df = subtotals_table.read().filter(
            ~F.col("bucket").isin(affected_buckets)
        )
        subtotals_table.replace(
            other_subtotals_df.union(
                _compute_bucket_subtotals(
                    emissions_table.read(affected_buckets), emissions_table.bucket
                )
            )
        )
        totals_table.apply(_compute_yearly_totals(subtotals_table.read()), mark)

    latest_revisions_df = _stage_latest_revisions(revisions, "co2_mt").selectExpr(
        *GRAIN, "IF(withdrawn, NULL, co2_mt) AS co2_mt"
    )
    return update_stream(
        warehouse, YEARLY_TOTALS, latest_revisions_df, write_batch, interval
    )


def _stage_latest_revisions(revisions: DataFrame, *measures: str) -> DataFrame:
    """Apply the staging rules and return the latest revision per key.

    The staging filter depends only on the key, so it can run first to keep the state small.
    """
    metadata_columns = (*REVISION_ORDER, "withdrawn")
    staged_df = revisions.filter(IS_STAGED_CO2).selectExpr(
        *metadata_columns, *STAGED_CO2_COLUMNS
    )
    return last_row_per_key(
        staged_df.selectExpr(*GRAIN, *metadata_columns, *measures),
        GRAIN,
        REVISION_ORDER,
    )


def _compute_bucket_subtotals(emissions_df: DataFrame, bucket_expr: str) -> DataFrame:
    return emissions_df.groupBy(
        F.expr(bucket_expr).alias("bucket"), "reference_year"
    ).agg(
        F.expr("count(co2_mt) AS countries"),
        F.expr("count(co2_mt) FILTER (WHERE is_revised) AS revised_countries"),
        F.expr("sum(co2_mt) AS co2_mt"),
        F.expr(
            "min(struct(-co2_mt AS negated, country_code)) FILTER (WHERE co2_mt IS NOT NULL) AS top"
        ),
    )


def _compute_yearly_totals(subtotals_df: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(column).alias(column)
        for column in ("countries", "revised_countries", "co2_mt")
    )
    top_emitter_exprs = (
        "min(top).country_code AS top_country",
        "-min(top).negated AS top_co2_mt",
    )
    yearly_df = subtotals_df.groupBy("reference_year").agg(
        *sum_exprs, *map(F.expr, top_emitter_exprs)
    )
    return yearly_df.selectExpr("*", f"countries = 0 AS {DELETED}")
