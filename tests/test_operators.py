"""Tests comparing the skew-resistant operators with brute-force results on data with a hot key."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict
from itertools import accumulate, product
from random import Random

import pytest

from carbonpanel.operators.bounded import (
    broadcast_if_small,
    broadcast_summary,
    collect_small,
    create_small_df,
)
from carbonpanel.operators.joining import prepare_for_skew_join
from carbonpanel.operators.lookups import join_salted
from carbonpanel.operators.merging import latest_max_per_key
from carbonpanel.operators.nearest import find_nearest_neighbours
from carbonpanel.operators.ranking import (
    compute_exact_medians,
    filter_top_ranked,
    with_ranks,
    with_weighted_ranks,
)
from carbonpanel.operators.repeating import repeat_rows
from carbonpanel.operators.sequence import with_neighbours
from carbonpanel.operators.slicing import (
    HOT_GROUP_ROWS,
    SLICE,
    plan_slicing,
    plan_slicings,
)
from carbonpanel.operators.widening import pivot_wide
from tests.comparing import get_physical_plan, collect_sorted_rows

SCHEMA = "id INT, team STRING, score DOUBLE, weight BIGINT"


def generate_skewed_rows(num_rows: int = 600) -> list[tuple]:
    rng = Random(0)
    teams = ("hot", "hot", "hot", "hot", None, None, "warm", "cold")
    return [
        (
            row_id,
            rng.choice(teams) if row_id % 50 else f"lone{row_id}",
            rng.choice(
                (None, 5.0, 5.0, 0.0, -0.0, rng.randrange(9), rng.uniform(-9, 9))
            ),
            rng.randint(1, 5),
        )
        for row_id in range(num_rows)
    ]


ROWS = generate_skewed_rows()


def get_rows_in_same_team(row: tuple) -> list[tuple]:
    return [other for other in ROWS if other[1] == row[1]]


def height(row: tuple) -> float:
    return -math.inf if row[2] is None else row[2]


@pytest.fixture
def scores(spark):
    return create_small_df(spark, ROWS, SCHEMA)


@pytest.fixture(params=[2, 100, 10**6], ids=["finely_cut", "hot_groups_cut", "uncut"])
def any_cuts(request, setting):
    setting(HOT_GROUP_ROWS, request.param)


@pytest.mark.usefixtures("any_cuts")
def test_ranks_count_strictly_greater_rows(scores):
    ranked_df = with_ranks(
        scores, ["team"], {"by_score": "score", "by_weight": "weight"}
    )
    assert collect_sorted_rows(ranked_df, "id", "by_score", "by_weight") == [
        (
            row[0],
            1
            + sum(height(other) > height(row) for other in get_rows_in_same_team(row)),
            1 + sum(other[3] > row[3] for other in get_rows_in_same_team(row)),
        )
        for row in ROWS
    ]


@pytest.mark.usefixtures("any_cuts")
def test_weighted_ranks_sum_weights_of_greater_and_tied_rows(scores):
    ranked_df = with_weighted_ranks(scores, [], {"place": "score"}, "weight")
    assert collect_sorted_rows(ranked_df, "id", "place.above", "place.tied") == [
        (
            row[0],
            sum(other[3] for other in ROWS if height(other) > height(row)),
            sum(other[3] for other in ROWS if height(other) == height(row)),
        )
        for row in ROWS
    ]


@pytest.mark.usefixtures("any_cuts")
def test_lag_lead_and_running_totals_span_slice_boundaries(scores):
    expected = []
    for team in {row[1] for row in ROWS}:
        team_rows = sorted((row for row in ROWS if row[1] == team), key=height)
        ids = [None, *(row[0] for row in team_rows), None]
        running_totals = accumulate(row[3] for row in team_rows)
        expected += zip(ids[1:-1], ids[:-2], ids[2:], running_totals, strict=True)
    slicing = plan_slicing(scores, ["team"], ["score", "id"])
    result_df = with_neighbours(scores, slicing, ["id"], "weight")
    assert collect_sorted_rows(
        result_df, "id", "previous.id", "next.id", "running_total"
    ) == sorted(expected)


def test_hot_key_with_one_third_of_rows_is_split_into_balanced_slices(spark):
    df = spark.range(15_000_000).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 40) AS key", "id"
    )
    slicing = plan_slicing(df, ["key"], ["id"])
    sizes = [
        size
        for (size,) in collect_sorted_rows(
            slicing.summarize(df, "count(1) AS size"), "size"
        )
    ]
    assert sum(sizes) == 5_000_000
    assert max(sizes) < 2_000_000


def test_slice_summary_shuffles_before_sorting(spark, setting):
    setting(HOT_GROUP_ROWS, 200)
    df = spark.range(0, 1000, numPartitions=2).selectExpr("id % 1 AS key", "id")
    slicing = plan_slicing(df, ["key"], ["id"])
    summary_df = slicing.summarize(
        df, "min(struct(id)).id AS first", "count(1) AS size"
    )
    first_ids, sizes = zip(
        *collect_sorted_rows(summary_df, "first", "size"), strict=True
    )
    assert [*first_ids, 1000] == list(accumulate(sizes, initial=0))
    after_shuffle, _, before_shuffle = get_physical_plan(summary_df).rpartition(
        "Exchange"
    )
    assert "Sort" in after_shuffle and "Sort" not in before_shuffle


def test_large_groups_are_sliced_for_each_sort_order_even_without_skew(spark):
    df = spark.range(3_000_000).selectExpr("id % 10 AS year", "id DIV 10 AS place")
    rank_exprs = {"down": "place", "up": "-place", "halves": "place % 2"}
    for slicing in plan_slicings(
        df, ["year"], [[expr] for expr in rank_exprs.values()]
    ):
        assert slicing.cuts
        sizes = collect_sorted_rows(
            slicing.assign(df).groupBy("year", SLICE).count(), SLICE, "count"
        )
        assert (
            max((size for slice_id, size in sizes if slice_id % 2 == 0), default=0)
            <= 100_000
        )
    has_expected_ranks = "down = 300000 - place AND up = place + 1 AND halves = IF(place % 2 = 1, 1, 150001)"
    assert (
        with_ranks(df, ["year"], rank_exprs).filter(has_expected_ranks).count()
        == 3_000_000
    )


def test_slice_boundaries_preserve_microsecond_precision(spark, setting):
    setting(HOT_GROUP_ROWS, 200)
    df = spark.range(1000).selectExpr("'hot' AS key", "timestamp_micros(id) AS time")
    sliced_df = plan_slicing(df, ["key"], ["time"]).assign(df)
    assert max(collect_sorted_rows(sliced_df.groupBy(SLICE).count(), "count")) < (200,)


def test_top_n_includes_all_ties(scores):
    rows = [row for row in ROWS if None not in row]
    ranks = [
        (
            row[0],
            1 + sum(height(other) > row[2] for other in get_rows_in_same_team(row)),
        )
        for row in rows
    ]
    top_df = filter_top_ranked(scores.dropna(), "team", "score", 10, "rank")
    assert collect_sorted_rows(top_df, "id", "rank") == [
        (row_id, rank) for row_id, rank in ranks if rank <= 10
    ]


def test_medians_are_exact_beyond_quantile_sketch_accuracy(spark):
    rng = Random(1)
    sizes = (1, 2, 7, 60_000)
    groups = {size: [rng.lognormvariate(0, 3) for _ in range(size)] for size in sizes}
    groups[0] = [1.0] * 30_000 + [3.0] * 30_000
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    medians_df = compute_exact_medians(
        create_small_df(spark, rows, "key INT, x DOUBLE"), "key", "x", "median"
    )
    assert dict(collect_sorted_rows(medians_df)) == {
        key: statistics.median(values) for key, values in groups.items()
    }


@pytest.mark.parametrize(
    "max_gathered", [0, 30, 1000], ids=["joined", "mixed", "gathered"]
)
def test_pivot_returns_cartesian_product_for_duplicate_keys(spark, max_gathered):
    rng = Random(2)
    rows = [
        (rng.choice("aaaaabcd"), rng.randrange(6), rng.choice("xy"), rng.randrange(9))
        for _ in range(90)
    ]
    values_by_key = defaultdict(lambda: defaultdict(list))
    for code, year, label, value in rows:
        values_by_key[code, year][label].append(value)
    expected = [
        (*key, *values)
        for key, values_by_label in values_by_key.items()
        for values in product(*(values_by_label[label] or [None] for label in "xyz"))
    ]
    long_df = create_small_df(
        spark, rows, "code STRING, year INT, label STRING, value INT"
    )
    pivot_exprs = {label: f"IF(label = '{label}', value, NULL)" for label in "xyz"}
    wide_df = pivot_wide(long_df, ["code", "year"], pivot_exprs, max_gathered)
    assert sorted(collect_sorted_rows(wide_df), key=repr) == sorted(expected, key=repr)


def test_rows_are_repeated_exactly_across_chunk_boundaries(spark):
    counts = [
        (str(copies), copies) for copies in (1, 2, 999, 1000, 1001, 2000, 1_002_002)
    ]
    repeated_df = repeat_rows(
        create_small_df(spark, counts, "key STRING, n BIGINT"), "n", ["key"]
    )
    assert repeated_df.columns == ["key"]
    assert collect_sorted_rows(repeated_df.groupBy("key").count()) == sorted(counts)


def test_latest_max_per_key_does_not_fill_nulls_from_older_rows(spark):
    rows = [("a", 1, 9, 9, 9), ("a", 2, 1, None, None), ("a", 2, 0, 2, None)]
    df = create_small_df(spark, rows, "key STRING, time INT, x INT, y INT, z INT")
    assert collect_sorted_rows(latest_max_per_key(df, ["key"], "time")) == [
        ("a", 2, 1, 2, None)
    ]


@pytest.mark.parametrize("count", [0, 1, 3, 900])
def test_nearest_neighbours_are_exact_with_dense_clusters_and_outliers(spark, count):
    rng = Random(3)

    def generate_point() -> tuple[float, float]:
        grid_point = (float(rng.randrange(8)), float(rng.randrange(8)))
        return rng.choice(
            [(1.0, 1.0), grid_point, (rng.gauss(0, 1), rng.paretovariate(0.5))]
        )

    points = {f"p{i}": generate_point() for i in range(count)}
    expected = [
        (name, position, neighbour)
        for name, coords in points.items()
        for position, neighbour in enumerate(
            sorted(
                points.keys() - {name},
                key=lambda other: (math.dist(coords, points[other]), other),
            )[:5],
            1,
        )
    ]
    rows = [(name, *coords) for name, coords in points.items()]
    df = create_small_df(spark, rows, "code STRING, x DOUBLE, y DOUBLE")
    neighbours_df = find_nearest_neighbours(df, "code", ["x", "y"], 5)
    assert collect_sorted_rows(
        neighbours_df, "code", "position", "neighbour"
    ) == sorted(expected)


@pytest.mark.parametrize("sized", [broadcast_if_small, broadcast_summary])
def test_broadcasts_only_within_row_limit(spark, setting, sized):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    for size, is_broadcast in ((10, True), (11, False)):
        joined_df = spark.range(100).join(sized(spark.range(size), 10), "id")
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
        assert joined_df.count() == size


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.usefixtures("eager_skew_splitting")
def test_aqe_splits_hot_key_in_self_join_with_aggregate(spark, how):
    df = spark.range(0, 50_000, 1, 4).selectExpr("IF(id % 10 > 0, 0, id) AS key", "id")
    joined_df = df.join(prepare_for_skew_join(df.groupBy("key").count()), "key", how)
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_salted_join_distributes_hot_null_key_and_preserves_all_rows(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", "false")
    df = spark.range(0, 30_000, 1, 2)
    df = df.selectExpr("IF(id % 10 = 0, id, NULL) AS key", "id AS _salt")
    lookup_df = (
        df.groupBy("key")
        .count()
        .selectExpr("*", "count AS total")
        .filter("NOT key <=> 0")
    )
    joined_df = join_salted(df, lookup_df, ["key"], "count")
    assert joined_df.columns == ["key", "_salt", "total"]
    assert collect_sorted_rows(joined_df.groupBy("total").count()) == [
        (None, 1),
        (1, 2_999),
        (27_000, 27_000),
    ]
    task_counts_df = (
        joined_df.selectExpr("spark_partition_id() AS task", "total")
        .groupBy("task")
        .count()
    )
    assert max(collect_sorted_rows(task_counts_df, "count")) < (10_000,)


def test_collect_small_raises_above_row_limit_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 10 rows"):
        collect_small(spark.range(11), 10)
