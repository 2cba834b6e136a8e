"""Compare the dev and prod marts before a release, without rebuilding or modifying them."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from carbonpanel.functions import rules
from carbonpanel.models import graph
from carbonpanel.models.definition import GRAIN, Model
from carbonpanel.models.marts import (
    DIM_COUNTRY,
    FCT_CO2_EMISSIONS,
    FCT_COUNTRY_RANKING,
    FCT_EMISSIONS_TREND,
)
from carbonpanel.operators.bounded import broadcast_if_small
from carbonpanel.operators.merging import union_all
from carbonpanel.storage.relations import Table
from carbonpanel.storage.scratch import ScratchScope, materialize
from carbonpanel.storage.warehouse import AUDIT, DEV, MARTS, PROD, Warehouse

log = logging.getLogger(__name__)

DIFFERING_KEYS = "target_diff"
LEFT_OVER_ROWS = "target_diff_rows"

# A key with more than roughly this many rows is hot, and its comparison is spread across tasks.
MAX_COLLECTED_ROWS_PER_KEY = 1_000
_SAMPLE_FRACTION = 0.02

# Up to this many hot keys are inlined in a filter, so that predicate pushdown can skip files.
MAX_LISTED_KEYS = 1_000

_GRAIN_ALIASES = {"country_key": "country_code", "profile_year": "reference_year"}
_COUNT_COLUMNS = ("prod_rows", "dev_rows", "prod_only", "dev_only")
_CHANGE_KINDS = ("added", "changed", "removed")


class _HotKeys(NamedTuple):
    """The hot `keys`, and a `prefilter` that keeps all their rows and supports Parquet pushdown."""

    keys: DataFrame
    prefilter: Column


def compare_targets(warehouse: Warehouse) -> Table:
    """Publish to dev's audit layer the country-year keys where each mart differs from prod.

    Identical rows are matched one to one, ignoring `updated_at`. Unmatched rows are stored in full
    in LEFT_OVER_ROWS, each with its `mart`, its `side` and its number of `copies`.
    """
    prod = warehouse.beside(PROD)
    dev = warehouse.beside(DEV)
    diff_table = dev.table(AUDIT, DIFFERING_KEYS)
    with ScratchScope():
        mart_diffs = dict(_diff_marts(prod, dev))
        dev.table(AUDIT, LEFT_OVER_ROWS).replace(
            union_all(
                (_get_unmatched_rows(*item) for item in mart_diffs.items()),
                allow_missing=True,
            )
        )
        summary_df = union_all(
            _summarize_differing_keys(*item) for item in mart_diffs.items()
        )
        _publish_and_report(diff_table, summary_df, sorted(mart_diffs))
    return diff_table


def _publish_and_report(
    diff_table: Table, summary_df: DataFrame, mart_names: Sequence[str]
) -> None:
    """Write the differing keys and log counts by mart and change kind, observed during the write."""
    observation = Observation()
    groups = list(product(mart_names, _CHANGE_KINDS))
    count_exprs = (
        F.expr(f"count_if(mart = '{mart}' AND change_kind = '{kind}') AS {mart}_{kind}")
        for mart, kind in groups
    )
    diff_table.replace(summary_df.observe(observation, *count_exprs))
    metrics = observation.get
    for mart, kind in groups:
        if count := metrics.get(f"{mart}_{kind}"):
            log.info("%s: %d keys %s", mart, count, kind)


def _diff_marts(prod: Warehouse, dev: Warehouse) -> Iterator[tuple[str, DataFrame]]:
    """Yield each mart's name and materialized diff.

    Marts with the same keys as the fact table reuse its sampled hot keys.
    """
    fact_dfs = (FCT_CO2_EMISSIONS.relation(target).read() for target in (prod, dev))
    fact_hot_keys = _detect_hot_keys(_union_targets(*fact_dfs))
    for mart in graph.select(MARTS):
        mart_dfs = (mart.relation(target).read() for target in (prod, dev))
        shares_fact_keys = _has_fact_keys(mart, prod) and _has_fact_keys(mart, dev)
        yield mart.name, materialize(
            _diff_rows(*mart_dfs, fact_hot_keys if shares_fact_keys else None)
        )


def _has_fact_keys(mart: Model, target: Warehouse) -> bool:
    """Return whether `mart` has the same keys as the fact table.

    The trend and ranking marts have one row per fact row, unless they are stale.
    """
    if mart in (FCT_EMISSIONS_TREND, FCT_COUNTRY_RANKING):
        return mart.relation(target).is_newer_than(FCT_CO2_EMISSIONS.relation(target))
    return mart == FCT_CO2_EMISSIONS


def _union_targets(prod_df: DataFrame, dev_df: DataFrame) -> DataFrame:
    """Union the prod and dev rows, keeping the compared columns and adding an `in_prod` flag."""
    combined_df = prod_df.selectExpr("*", "true AS in_prod").unionByName(
        dev_df.selectExpr("*", "false AS in_prod"), allowMissingColumns=True
    )
    return combined_df.withColumnsRenamed(_GRAIN_ALIASES).drop("updated_at")


def _diff_rows(
    prod_df: DataFrame, dev_df: DataFrame, hot_keys: _HotKeys | None = None
) -> DataFrame:
    """Return each differing key's counts and `_unpaired` rows, using one shuffle of both sides.

    Hot keys have `_is_whole` set to false and produce one row per distinct row, matched or not.
    """
    combined_df = _union_targets(prod_df, dev_df)
    regular_df, hot_df = _split_by_hot_keys(
        combined_df, hot_keys or _detect_hot_keys(combined_df)
    )
    count_diff = F.expr("prod_rows - dev_rows")
    unmatched_row = F.struct(
        count_diff.alias("_surplus"), *combined_df.drop("in_prod").columns
    )
    diff_columns = {
        "prod_only": F.greatest(count_diff, F.lit(0)),
        "dev_only": F.greatest(-count_diff, F.lit(0)),
        "_unpaired": F.when(count_diff != 0, unmatched_row),
    }
    sum_exprs = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    regular_diff_df = (
        _counted(regular_df, by_key=True)
        .withColumns(diff_columns)
        .groupBy(GRAIN)
        .agg(*sum_exprs, F.collect_list("_unpaired").alias("_unpaired"))
        .filter("prod_only + dev_only > 0")
        .selectExpr("*", "true AS _is_whole")
    )
    hot_diff_df = _counted(hot_df, by_key=False).withColumns(diff_columns)
    unmatched_array_sql = "array_compact(array(_unpaired)) AS _unpaired"
    return regular_diff_df.unionByName(
        hot_diff_df.selectExpr(
            *GRAIN, *_COUNT_COLUMNS, unmatched_array_sql, "false AS _is_whole"
        )
    )


def _detect_hot_keys(rows: DataFrame) -> _HotKeys:
    """Detect hot keys by sampling.

    This only affects load balancing: the diff is the same with any hot keys, or none.
    """
    counts_df = (
        rows.select(GRAIN).sample(_SAMPLE_FRACTION, seed=0).groupBy(GRAIN).count()
    )
    hot_keys_df = broadcast_if_small(
        counts_df.filter(F.col("count") > _SAMPLE_FRACTION * MAX_COLLECTED_ROWS_PER_KEY)
    )
    collected_keys = hot_keys_df.take(MAX_LISTED_KEYS + 1)
    prefilter = F.lit(True)
    if len(collected_keys) <= MAX_LISTED_KEYS:
        for name in GRAIN:
            prefilter &= _null_safe_isin(
                F.col(name), {key[name] for key in collected_keys}
            )
    return _HotKeys(hot_keys_df, prefilter)


def _null_safe_isin(column: Column, values: set) -> Column:
    in_values = column.isin(sorted(values - {None}))
    return in_values | column.isNull() if None in values else in_values


def _split_by_hot_keys(
    rows: DataFrame, hot_keys: _HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Split into regular-key and hot-key rows. The latter need no scan if there are no hot keys."""
    key_hash = F.xxhash64(*GRAIN).alias("_key")
    hashed_df = rows.select("*", key_hash)
    hot_hashes_df = hot_keys.keys.select(key_hash)
    regular_df = hashed_df.join(hot_hashes_df, "_key", "anti")
    hot_df = hashed_df.filter(hot_keys.prefilter).join(hot_hashes_df, "_key", "semi")
    return regular_df.drop("_key"), hot_df.drop("_key")


def _counted(rows: DataFrame, by_key: bool) -> DataFrame:
    """Count the occurrences of each distinct row in prod and in dev.

    Rows are shuffled by key if `by_key` is set, otherwise by all columns after partial aggregation.
    """
    # The surrogate key is the largest column, so shuffle it only where it cannot be recomputed.
    encode_exprs, decode_exprs = {}, {}
    if "emission_id" in rows.columns:
        expected_id = rules.EMISSION_ID
        encode_exprs["emission_id"] = F.expr(
            f"IF(emission_id <=> {expected_id}, NULL, array(emission_id))"
        )
        decode_exprs["emission_id"] = F.expr(
            f"IF(emission_id IS NULL, {expected_id}, emission_id[0])"
        )
    rows = rows.withColumns(encode_exprs)
    partitioned_df = rows.repartition(*GRAIN) if by_key else rows
    counts_df = partitioned_df.groupBy(rows.drop("in_prod").columns).agg(
        F.expr("count_if(in_prod) AS prod_rows"),
        F.expr("count_if(NOT in_prod) AS dev_rows"),
    )
    return counts_df.withColumns(decode_exprs)


def _get_unmatched_rows(mart_name: str, diff_df: DataFrame) -> DataFrame:
    unmatched_df = diff_df.select(F.inline("_unpaired"))
    return unmatched_df.selectExpr(
        f"'{mart_name}' AS mart",
        f"IF(_surplus > 0, '{PROD}', '{DEV}') AS side",
        "abs(_surplus) AS copies",
        *unmatched_df.drop("_surplus").columns,
    )


def _summarize_differing_keys(mart_name: str, diff_df: DataFrame) -> DataFrame:
    """Return the change kind, row counts and changed columns for each differing key.

    Matched rows contribute the same values to both sides, so only unmatched rows are compared.
    """
    value_columns = sorted(
        diff_df.select(F.inline("_unpaired")).drop(*GRAIN, "_surplus").columns
    )
    changed_columns_sql = ", ".join(
        f"IF({_unmatched_values_sql(name, '+')} <=> {_unmatched_values_sql(name, '-')}, NULL, '{name}')"
        for name in value_columns
    )
    regular_summary_df = diff_df.filter("_is_whole").selectExpr(
        *GRAIN,
        *_COUNT_COLUMNS,
        f"IF(prod_rows = dev_rows, concat_ws(',', {changed_columns_sql}), NULL) AS names",
    )
    summary_df = regular_summary_df.unionByName(
        _summarize_hot_keys(diff_df.filter("NOT _is_whole"), value_columns)
    )
    # If the row counts differ, so do the value frequencies of every column, including the keys.
    key_columns = _GRAIN_ALIASES if mart_name == DIM_COUNTRY.name else GRAIN
    all_column_names = ",".join(sorted([*value_columns, *key_columns]))
    return summary_df.selectExpr(
        f"'{mart_name}' AS mart",
        *GRAIN,
        """CASE WHEN prod_rows = 0 THEN 'added' WHEN dev_rows = 0 THEN 'removed'
                ELSE 'changed' END AS change_kind""",
        *_COUNT_COLUMNS,
        f"""CASE WHEN prod_rows = dev_rows THEN coalesce(names, '')
                 WHEN least(prod_rows, dev_rows) > 0 THEN '{all_column_names}' END AS changed_columns""",
    )


def _unmatched_values_sql(column: str, sign: str) -> str:
    """Return SQL for a column's sorted `_unpaired` values. `sign` is "+" for prod, "-" for dev."""
    repeated_value_sql = f"array_repeat(one.`{column}`, int({sign}one._surplus))"
    return f"sort_array(flatten(transform(_unpaired, one -> {repeated_value_sql})))"


def _summarize_hot_keys(
    hot_diff_df: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Return the counts and changed column `names` of differing hot keys, which span tasks."""
    counts_df = hot_diff_df.groupBy(GRAIN).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    changed_columns_df = (
        hot_diff_df.select(F.inline("_unpaired"))
        .select(
            *GRAIN, "_surplus", *(F.col(name).cast("string") for name in value_columns)
        )
        .unpivot([*GRAIN, "_surplus"], value_columns, "name", "value")
        .groupBy(*GRAIN, "name", "value")
        .agg(F.expr("sum(_surplus) AS surplus"))
        .filter("surplus != 0")
        .groupBy(GRAIN)
        .agg(F.expr("array_join(sort_array(collect_set(name)), ',') AS names"))
    )
    return counts_df.filter("prod_only + dev_only > 0").join(
        changed_columns_df, GRAIN, "left"
    )
