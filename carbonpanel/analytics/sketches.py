"""Approximate analytics using mergeable sketches to avoid the shuffle cost of exact results."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonpanel.functions import rules
from carbonpanel.functions.clock import utc_floor
from carbonpanel.models.definition import GRAIN
from carbonpanel.operators.bounded import broadcast_summary
from carbonpanel.operators.searching import with_count_below
from carbonpanel.sources.records import OBSERVATION_KEY, usable_records

PERCENTILES = (10, 25, 50, 75, 90, 99)

# The quantile sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000

# 255 quantiles per year give a percent rank to within 1 / 510, plus the sketch's own error.
_GRID_SIZE = 255

# Theta sketches of 2**15 entries are exact up to that size, and have a standard error of 0.55%.
_THETA_BITS = 15

# Counts from a frequent-items sketch of this size are off by less than 0.03% of all rows.
_MAX_TRACKED_CODES = 10_000

# Large scans produce more sketches than one task can merge, so pre-aggregate by partition group.
_BUNDLE = "spark_partition_id() DIV 512 AS bundle"


def estimate_per_capita_quantiles(
    country_years: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate per-capita emissions quantiles across countries, per year and for 'all' years."""
    quantiles_sql = _approx_quantiles_sql(
        rules.TONNES_PER_CAPITA, [pct / 100 for pct in percentiles]
    )
    return (
        country_years.rollup("reference_year")
        .agg(
            F.expr("count(1) AS country_years"), F.expr(f"{quantiles_sql} AS quantiles")
        )
        .selectExpr("*", "posexplode(quantiles) AS (offset, co2_per_capita_t)")
        .selectExpr(
            "coalesce(CAST(reference_year AS STRING), 'all') AS period",
            f"array({', '.join(map(str, percentiles))})[offset] AS percent",
            "country_years",
            "co2_per_capita_t",
        )
    )


def estimate_percent_ranks(country_years: DataFrame) -> DataFrame:
    """Estimate, for each country-year, the fraction of countries that emitted more that year.

    Each row is looked up in its year's broadcast quantiles, avoiding a sort or shuffle by year.
    """
    # Negate the measures so that counting quantiles below a value counts the higher emitters.
    measures = {"co2": "-co2_mt", "per_capita": f"-{rules.MEGATONNES_PER_CAPITA}"}
    values = country_years.selectExpr(
        *GRAIN, *(f"{sql} AS {name}" for name, sql in measures.items())
    )
    midpoints = [(n + 0.5) / _GRID_SIZE for n in range(_GRID_SIZE)]
    quantile_grids = values.groupBy("reference_year").agg(
        F.expr("count(1) AS countries"),
        *(
            F.expr(f"{_approx_quantiles_sql(name, midpoints)} AS {name}_grid")
            for name in measures
        ),
    )
    joined = values.join(broadcast_summary(quantile_grids), "reference_year")
    for name in measures:
        grid = F.col(f"{name}_grid")
        joined = with_count_below(joined, f"{name}_at", grid, _GRID_SIZE, F.col(name))
    return joined.selectExpr(
        *GRAIN,
        "countries",
        *(f"{name}_at / {_GRID_SIZE} AS {name}_standing" for name in measures),
    )


def estimate_daily_coverage(records: DataFrame) -> DataFrame:
    """Estimate distinct countries and observations per UTC day, plus cumulative observations.

    A theta sketch retains the smallest hashes, so duplicates and input order do not affect it.
    """
    observation_hash = f"xxhash64({', '.join(OBSERVATION_KEY)})"
    daily_sketches = (
        usable_records(records)
        .selectExpr(
            "*", f"{utc_floor('fetched_at', timedelta(days=1))} AS day_start", _BUNDLE
        )
        .groupBy("day_start", "bundle")
        .agg(
            F.expr("count(1) AS records"),
            F.expr(f"theta_sketch_agg(country_code, {_THETA_BITS}) AS codes"),
            F.expr(f"theta_sketch_agg({observation_hash}, {_THETA_BITS}) AS seen"),
        )
        .groupBy("day_start")
        .agg(
            F.expr("sum(records) AS records"),
            F.expr(f"theta_union_agg(codes, {_THETA_BITS}) AS codes"),
            F.expr(f"theta_union_agg(seen, {_THETA_BITS}) AS seen"),
        )
    )
    # The unpartitioned window only processes one fixed-size sketch per calendar day.
    cumulative_sketch = (
        f"theta_union_agg(seen, {_THETA_BITS}) OVER (ORDER BY day_start)"
    )
    return daily_sketches.selectExpr(
        "day_start",
        "records",
        "theta_sketch_estimate(codes) AS countries",
        "theta_sketch_estimate(seen) AS observations",
        f"theta_sketch_estimate({cumulative_sketch}) AS observations_so_far",
    )


def find_frequent_codes(
    indicators_raw: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find country codes with at least `min_share` of rows, in one pass without shuffling by code.

    The threshold is lowered by 5%, more than the sketch's error bound, to avoid false negatives.
    """
    threshold = 0.95 * min_share
    merged_sketch = f"approx_top_k_combine(sketch, {_MAX_TRACKED_CODES})"
    top_k_sql = f"approx_top_k_estimate({merged_sketch}, {math.ceil(1.1 / threshold)})"
    return (
        indicators_raw.filter("country_code IS NOT NULL")
        .selectExpr("country_code", _BUNDLE)
        .groupBy("bundle")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(country_code, {_MAX_TRACKED_CODES}) AS sketch"
            ),
            F.expr("count(1) AS total_rows"),
        )
        # Unlike a global aggregate, grouping by a constant returns no rows for empty input.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"{top_k_sql} AS frequent"), F.expr("sum(total_rows) AS total_rows")
        )
        .selectExpr("inline(frequent) AS (country_code, estimated_rows)", "total_rows")
        .filter(f"estimated_rows >= {threshold}D * total_rows")
    )


def _approx_quantiles_sql(value: str, probabilities: Sequence[float]) -> str:
    literals = ", ".join(f"{probability}D" for probability in probabilities)
    return f"percentile_approx({value}, array({literals}), {QUANTILE_ACCURACY})"
