"""Exact k-nearest-neighbour search in low dimensions, without an all-pairs comparison.

A k-d tree built on sample medians partitions the space into cells with similar point counts. The
first shuffle finds each point's neighbours within its home cell, which gives an upper bound on the
distance to its true neighbours. The second sends the point only to the cells within that radius.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonpanel.operators.joining import prepare_for_skew_join
from carbonpanel.storage.scratch import materialize

# Serialize this module with the task closures so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINTS_PER_CELL = 50_000
SAMPLES_PER_CELL = 32
MAX_CELLS = 2**14
_MIN_POINTS_PER_TASK = 2_000
_POINTS_PER_BLOCK = 64


@dataclass(frozen=True)
class KDTreeNode:
    """A k-d tree node. Each leaf has a unique `cell` ID and no split axis."""

    cell: int
    axis: int | None = None
    boundary: float = 0.0
    low: KDTreeNode | None = None
    high: KDTreeNode | None = None

    @classmethod
    def around(
        cls, points: np.ndarray, min_leaf_size: int, cell: int = 0
    ) -> KDTreeNode:
        """Build a tree by recursively splitting near the median, trying high-variance axes first.

        A node is split only if both children get at least `min_leaf_size` points.
        """
        if len(points) < 2 * min_leaf_size:
            return cls(cell)
        for axis in np.argsort(-points.std(axis=0)):
            sorted_coords = np.sort(points[:, axis])
            splits = np.flatnonzero(sorted_coords[:-1] < sorted_coords[1:]) + 1
            splits = splits[
                (splits >= min_leaf_size) & (splits <= len(points) - min_leaf_size)
            ]
            if len(splits):
                split_idx = int(splits[np.argmin(np.abs(2 * splits - len(points)))])
                is_low = points[:, axis] < sorted_coords[split_idx]
                low = cls.around(points[is_low], min_leaf_size, cell)
                high = cls.around(points[~is_low], min_leaf_size, cell + split_idx)
                return cls(cell, int(axis), float(sorted_coords[split_idx]), low, high)
        return cls(cell)

    def reached(
        self,
        points: np.ndarray,
        radii: np.ndarray | None = None,
        indices: np.ndarray | None = None,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of the points inside it or within their radius of it."""
        indices = np.arange(len(points)) if indices is None else indices
        if not len(indices):
            return
        if self.axis is None:
            yield self.cell, indices
            return
        offsets = points[indices, self.axis] - self.boundary
        margin = 0.0 if radii is None else radii[indices]
        yield from self.low.reached(points, radii, indices[offsets < margin])
        yield from self.high.reached(points, radii, indices[offsets >= -margin])


def find_nearest_neighbours(
    points: DataFrame, key: str, coord_cols: Sequence[str], k: int
) -> DataFrame:
    """Find the `k` nearest neighbours of each point, excluding the point itself.

    Returns the columns `key`, `position`, `neighbour` and `distance`. `key` must be a unique
    string column, and is also used to break ties in distance.
    """
    points = materialize(points.selectExpr(f"{key} AS name", *coord_cols))
    # Among points with identical coordinates, only the first k + 1 can be neighbours of any point.
    search_points = materialize(
        points.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {', '.join(coord_cols)} ORDER BY name) AS position",
        ).where(f"position <= {k + 1}")
    )
    duplicate_groups = (
        search_points.groupBy(*coord_cols)
        .agg(F.expr("sort_array(collect_list(name)) AS names"))
        .where(f"size(names) > {k}")
    )
    duplicate_neighbours = (
        points.join(prepare_for_skew_join(duplicate_groups), list(coord_cols))
        .where(f"name > get(names, {k})")
        .selectExpr(
            "name", f"explode(slice(names, 1, {k})) AS neighbour", "0D AS distance"
        )
    )
    return (
        _find_candidates(search_points.drop("position"), list(coord_cols), k + 1)
        .where("name != neighbour")
        .unionByName(duplicate_neighbours)
        .selectExpr(
            f"name AS {key}",
            "row_number() OVER (PARTITION BY name ORDER BY distance, neighbour) AS position",
            "neighbour",
            "distance",
        )
        .where(f"position <= {k}")
    )


def _find_candidates(points: DataFrame, coord_cols: list[str], k: int) -> DataFrame:
    """For each point, return the `k` nearest points from every cell within its search radius."""
    num_points = points.count()
    num_cores = points.sparkSession.sparkContext.defaultParallelism
    num_cells = min(max(num_points // POINTS_PER_CELL, 2 * num_cores), MAX_CELLS)
    tree = _plan_cells(
        points.select(coord_cols), num_cells * SAMPLES_PER_CELL / max(num_points, 1), k
    )
    # The search is CPU-intensive but its rows are small, so AQE would use too few partitions.
    num_partitions = max(min(num_cells, num_points // _MIN_POINTS_PER_TASK), 1)

    def assign_home_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            home_cells = np.zeros(len(batch), dtype=np.int64)
            for cell, indices in tree.reached(batch[coord_cols].to_numpy()):
                home_cells[indices] = cell
            yield batch.assign(home=home_cells)

    def replicate_to_candidate_cells(cell_points: pd.DataFrame) -> pd.DataFrame:
        coords = cell_points[coord_cols].to_numpy()
        _, distances = _search_cell(coords, coords, k)
        candidate_cells = tree.reached(coords, _search_radius(distances))
        return pd.concat(
            cell_points.iloc[indices].assign(cell=cell)
            for cell, indices in candidate_cells
        )

    def find_neighbours_in_cell(queries: pd.DataFrame) -> pd.DataFrame:
        cell_points = queries[queries["home"] == queries["cell"]].sort_values("name")
        indices, distances = _search_cell(
            cell_points[coord_cols].to_numpy(), queries[coord_cols].to_numpy(), k
        )
        query_idx, rank_idx = np.nonzero(indices >= 0)
        return pd.DataFrame(
            {
                "name": queries["name"].to_numpy()[query_idx],
                "neighbour": cell_points["name"].to_numpy()[
                    indices[query_idx, rank_idx]
                ],
                "distance": distances[query_idx, rank_idx],
            }
        )

    schema_with_home = f"{points.schema.toDDL()}, home BIGINT"
    return (
        points.mapInPandas(assign_home_cells, schema_with_home)
        .repartition(num_partitions, "home")
        .groupBy("home")
        .applyInPandas(replicate_to_candidate_cells, f"{schema_with_home}, cell BIGINT")
        .repartition(num_partitions, "cell")
        .groupBy("cell")
        .applyInPandas(
            find_neighbours_in_cell, "name STRING, neighbour STRING, distance DOUBLE"
        )
    )


def _plan_cells(points: DataFrame, fraction: float, k: int) -> KDTreeNode:
    """Build a k-d tree from a sample of at most roughly SAMPLES_PER_CELL * MAX_CELLS points."""
    sample = points.sample(min(fraction, 1.0), seed=0).toArrow().to_pandas().to_numpy()
    return KDTreeNode.around(sample, max(SAMPLES_PER_CELL, k))


def _search_cell(
    cell_points: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and distances of each query's `k` nearest points, padded with -1 and infinity.

    Applies the same two-pass search used across cells to small blocks within one cell: first the
    query's home block, then every block within its search radius.
    """
    tree = KDTreeNode.around(cell_points, max(_POINTS_PER_BLOCK, k))
    indices_by_block = dict(tree.reached(cell_points))
    radii = None
    for _ in range(2):
        indices = np.full((len(queries), k), -1)
        distances = np.full((len(queries), k), np.inf)
        for block, query_idx in tree.reached(queries, radii):
            point_idx = indices_by_block[block]
            candidate_dists = np.linalg.norm(
                queries[query_idx, None] - cell_points[point_idx], axis=2
            )
            candidate_dists = np.hstack([distances[query_idx], candidate_dists])
            candidate_idx = np.hstack(
                [
                    indices[query_idx],
                    np.broadcast_to(point_idx, (len(query_idx), len(point_idx))),
                ]
            )
            top_k = np.lexsort((candidate_idx, candidate_dists))[:, :k]
            indices[query_idx] = np.take_along_axis(candidate_idx, top_k, axis=1)
            distances[query_idx] = np.take_along_axis(candidate_dists, top_k, axis=1)
        radii = _search_radius(distances)
    return indices, distances


def _search_radius(distances: np.ndarray) -> np.ndarray:
    """Return the farthest neighbour distance so far, with a tolerance so rounding drops no ties."""
    return distances[:, -1] * (1 + 1e-9)
