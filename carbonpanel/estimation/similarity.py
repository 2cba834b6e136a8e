"""Country similarity: nearest-neighbour peers and k-means clustering by fuel mix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonpanel.functions import rules
from carbonpanel.models.definition import GRAIN
from carbonpanel.operators.bounded import collect_small
from carbonpanel.operators.merging import last_row_per_key
from carbonpanel.operators.nearest import find_nearest_neighbours
from carbonpanel.storage.scratch import materialize

NUM_PEERS = 5
NUM_CLUSTERS = 5

# K-means has converged once this fraction of countries has no centroid closer by more than MARGIN.
SETTLED_SHARE, MARGIN = 0.99, 5e-4

_PEER_FEATURES = {
    "renewable": "renewable_energy_pct / 100",
    "access": "electricity_access_pct / 100",
    "urban": "urban_population_pct / 100",
    "emissions": f"log10({rules.TONNES_PER_CAPITA})",
}
_FUEL_SHARE_EXPRS = {
    f"{fuel}_share": rules.share_of_co2(rules.fuel_amount(fuel)) for fuel in rules.FUELS
}

Centroids = list[list[float]]


def find_nearest_peers(enriched_df: DataFrame, num_peers: int = NUM_PEERS) -> DataFrame:
    """Find each country's nearest neighbours by energy, development and emissions.

    Uses each country's latest year with no missing features.
    """
    features_df = (
        enriched_df.filter("co2_mt > 0")
        .selectExpr(
            *GRAIN, *(f"{sql} AS {feature}" for feature, sql in _PEER_FEATURES.items())
        )
        .dropna()
    )
    latest_df = last_row_per_key(features_df, ["country_code"], ["reference_year"])
    neighbours_df = find_nearest_neighbours(
        latest_df, "country_code", list(_PEER_FEATURES), num_peers
    )
    return neighbours_df.withColumnRenamed("neighbour", "peer_code")


def cluster_fuel_mixes(
    country_years_df: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster countries with k-means on their latest valid fuel shares."""
    valid_df = (
        country_years_df.filter("co2_mt > 0")
        .selectExpr(
            *GRAIN, *(f"{sql} AS {share}" for share, sql in _FUEL_SHARE_EXPRS.items())
        )
        .filter(" AND ".join(f"{share} BETWEEN 0 AND 1" for share in _FUEL_SHARE_EXPRS))
    )
    countries_df = materialize(
        last_row_per_key(valid_df, ["country_code"], ["reference_year"])
    )
    num_clusters = (
        countries_df.select(*_FUEL_SHARE_EXPRS).distinct().limit(num_clusters).count()
    )
    centroids, means = _refine_centroids(
        countries_df, _init_centroids(countries_df, num_clusters), num_clusters
    )
    return countries_df.selectExpr(
        "*", f"{_nearest_centroid_sql(centroids)} AS cluster_id"
    ).selectExpr("*", f"{_centroid_distances_sql(means)}[cluster_id] AS distance")


def _init_centroids(countries_df: DataFrame, num_clusters: int) -> Centroids:
    if num_clusters < 2:
        return [[0.0] * len(_FUEL_SHARE_EXPRS)]
    features_df = countries_df.select(
        array_to_vector(F.array(*_FUEL_SHARE_EXPRS)).alias("features")
    )
    model = KMeans(k=num_clusters, tol=MARGIN / 2, maxIter=2**31 - 1, seed=0).fit(
        features_df
    )
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def _refine_centroids(
    countries_df: DataFrame, centroids: Centroids, num_clusters: int
) -> tuple[Centroids, Centroids]:
    """Run Lloyd's algorithm to convergence and return the assignment centroids and cluster means.

    Every reassignment reduces the within-cluster sum of squares, so the loop terminates.
    """
    if not num_clusters:
        return centroids, centroids
    mean_expr = (
        f"array({', '.join(f'avg({share})' for share in _FUEL_SHARE_EXPRS)}) AS mean"
    )
    while True:
        means_df = countries_df.groupBy(
            F.expr(f"{_nearest_centroid_sql(centroids)} AS id")
        ).agg(F.expr(mean_expr))
        means = [row.mean for row in sorted(collect_small(means_df, num_clusters))]
        if len(means) < num_clusters:
            farthest_point = f"max_by(array({', '.join(_FUEL_SHARE_EXPRS)}), array_min({_centroid_distances_sql(means)}))"
            means.append(countries_df.selectExpr(farthest_point).first()[0])
        elif (
            _compute_converged_fraction(countries_df, centroids, means) >= SETTLED_SHARE
        ):
            return centroids, means
        centroids = means


def _compute_converged_fraction(
    countries_df: DataFrame, centroids: Centroids, means: Centroids
) -> float:
    excess_distance = f"{_centroid_distances_sql(means)}[{_nearest_centroid_sql(centroids)}] - array_min({_centroid_distances_sql(means)})"
    return countries_df.selectExpr(f"avg(int({excess_distance} <= {MARGIN}D))").first()[
        0
    ]


def _centroid_distances_sql(centroids: Centroids) -> str:
    """Return SQL for an array of the Euclidean distances from a row to each centroid."""

    def distance_sql(centroid: list[float]) -> str:
        squared_diffs = (
            f"pow({share} - {coord!r}D, 2)"
            for share, coord in zip(_FUEL_SHARE_EXPRS, centroid, strict=True)
        )
        return f"sqrt({' + '.join(squared_diffs)})"

    return f"array({', '.join(map(distance_sql, centroids))})"


def _nearest_centroid_sql(centroids: Centroids) -> str:
    distances = _centroid_distances_sql(centroids)
    return f"CAST(array_position({distances}, array_min({distances})) - 1 AS INT)"
