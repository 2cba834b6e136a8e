"""Propagate CO2 revisions to the fact and trend marts, recomputing only the revised countries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from carbonpanel.ingest.co2 import MergeReport, merge_revisions
from carbonpanel.models import graph
from carbonpanel.models.definition import GRAIN
from carbonpanel.models.marts import (
    FCT_CO2_EMISSIONS,
    FCT_EMISSIONS_TREND,
    compute_emissions_trend,
)
from carbonpanel.operators.bounded import broadcast_if_small
from carbonpanel.operators.merging import keys_not_null_sql
from carbonpanel.quality.screening import revalidate_if_stale
from carbonpanel.sources.tables import CO2_KEY
from carbonpanel.storage.rewrites import replace_keys
from carbonpanel.storage.scratch import ScratchScope
from carbonpanel.storage.warehouse import Warehouse


def refresh_revised_countries(
    warehouse: Warehouse, revisions: DataFrame, run_time: datetime
) -> MergeReport:
    """Merge revisions into the raw table, then incrementally refresh the fact and trend marts.

    Neither mart has cross-country dependencies, so rows for other countries are unchanged,
    including `updated_at`. Both marts are clustered by country, and only files containing a revised
    country are rewritten. The ranking does depend on other countries and needs a rebuild.

    The recomputed rows are already clustered, so they are written once, as separate files.
    """
    report = merge_revisions(warehouse, revisions)
    revalidate_if_stale(warehouse, graph.MODELS)
    country_codes = (
        revisions.filter(keys_not_null_sql(CO2_KEY))
        .selectExpr("iso_code AS country_code")
        .distinct()
    )
    fact_table = FCT_CO2_EMISSIONS.relation(warehouse)
    trend_table = FCT_EMISSIONS_TREND.relation(warehouse)
    with ScratchScope():
        revised_codes = broadcast_if_small(country_codes)
        inputs = (
            graph.get_input_relation(warehouse, name)
            .read()
            .join(revised_codes, "country_code", "left_semi")
            for name in FCT_CO2_EMISSIONS.inputs
        )
        staged_facts = fact_table.stage(FCT_CO2_EMISSIONS.compute(*inputs, run_time))
        staged_trends = trend_table.stage(
            compute_emissions_trend(staged_facts.read(), staged_facts.rows)
        )
        for table, staged_rows in (
            (fact_table, staged_facts),
            (trend_table, staged_trends),
        ):
            replace_keys(table, revised_codes, staged_rows, GRAIN)
    return report
