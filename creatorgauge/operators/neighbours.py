"""Exact k-nearest-neighbour (kNN) search in low dimensions, without a cross join.

Points are partitioned into cells of bounded size. A local search in each point's own cell gives an
upper bound on the distance to its true neighbours. Only cells within that radius are then searched.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, expr, least

from creatorgauge.operators.joins import join_aggregated
from creatorgauge.operators.ordering import get_top_n_per_group
from creatorgauge.sources.scratch import materialize, release

CELL_SIZE = 1_024
_CELLS_PER_TASK = 100

# A cell is split in four along its highest-variance axis, at the quartiles of a normal distribution.
_QUARTILE_Z_SCORE = 0.6745
# Cell IDs encode the path through the split tree, so the depth is capped to fit in 64 bits.
_MAX_TREE_DEPTH = 30
# Prevents floating-point error from excluding a point that lies exactly at the search radius.
_RADIUS_TOLERANCE = 1e-9


def _compute_cell_splits(
    points: DataFrame, num_dimensions: int, cell_size: int
) -> DataFrame:
    """Return the split `axis`, three split points (`cuts`) and `diameter` of each oversized cell."""
    axes = range(num_dimensions)
    axis_stats_sql = ", ".join(
        f"struct(stddev_pop(position[{axis}]) AS deviation, {axis} AS axis, avg(position[{axis}]) AS mean)"
        for axis in axes
    )
    squared_diagonal_sql = " + ".join(
        f"pow(max(position[{axis}]) - min(position[{axis}]), 2)" for axis in axes
    )
    offset_sql = f"{_QUARTILE_Z_SCORE} * widest.deviation"
    return (
        points.groupBy("cell")
        .agg(
            count("*").alias("size"),
            expr(f"array_max(array({axis_stats_sql})) AS widest"),
            expr(f"sqrt({squared_diagonal_sql}) AS diameter"),
        )
        .where(f"size > {cell_size}")
        .selectExpr(
            "cell",
            "widest.axis",
            f"array(widest.mean - {offset_sql}, widest.mean, widest.mean + {offset_sql}) AS cuts",
            "diameter",
        )
    )


def _assign_child_cells(
    points: DataFrame, splits: DataFrame, radius_sql: str
) -> DataFrame:
    """Assign each point in a split cell to every child cell within `radius_sql` along the split axis."""

    def child_id(coordinate: str) -> str:
        return "cell * 4 + 1 + " + " + ".join(
            f"int(cuts[{i}] < {coordinate})" for i in range(3)
        )

    children = f"sequence({child_id(f'position[axis] - {radius_sql}')}, {child_id(f'position[axis] + {radius_sql}')})"
    return (
        points.join(splits, "cell", "left")
        .withColumn("cell", explode(expr(f"coalesce({children}, array(cell))")))
        .drop("axis", "cuts")
    )


def _partition_into_cells(
    points: DataFrame, num_dimensions: int, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their `cell` and initial search `radius`, and the splits at each tree level.

    A cell is only split if it contains enough neighbours, so its diameter is a valid upper bound
    even for a point that ends up alone in a child cell.
    """
    points = materialize(
        points.selectExpr("*", "0L AS cell", "double('inf') AS radius")
    )
    splits_by_level: list[DataFrame] = []
    while len(splits_by_level) < _MAX_TREE_DEPTH:
        splits = materialize(_compute_cell_splits(points, num_dimensions, cell_size))
        if splits.isEmpty():
            break
        splits_by_level.append(splits.drop("diameter"))
        reassigned = _assign_child_cells(points, splits, "0").withColumn(
            "radius", least("radius", "diameter")
        )
        previous_points = points
        points = materialize(reassigned.drop("diameter"))
        release(previous_points)
    return points, splits_by_level


def _make_local_knn(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Build a function that finds each query point's `k` nearest candidates in one cell, including ties."""

    def local_knn(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame()
        candidate_positions = np.stack(candidates["position"])
        kth_idx = min(k, len(candidate_positions)) - 1
        results = []
        for start in range(0, len(queries), CELL_SIZE):
            batch = queries.iloc[start : start + CELL_SIZE]
            coords_by_axis = zip(np.stack(batch["position"]).T, candidate_positions.T)
            distances = np.sqrt(
                sum(np.subtract.outer(a, b) ** 2 for a, b in coords_by_axis)
            )
            thresholds = np.minimum(
                np.partition(distances, kth_idx)[:, kth_idx], batch["radius"].to_numpy()
            )
            query_idx, candidate_idx = np.nonzero(distances <= thresholds[:, None])
            pairs = {
                "id": batch["id"].to_numpy()[query_idx],
                "neighbour_id": candidates["id"].to_numpy()[candidate_idx],
                "distance": distances[query_idx, candidate_idx],
            }
            results.append(pd.DataFrame(pairs))
        return pd.concat(results)

    return local_knn


def _search_cells(
    queries: DataFrame, candidates: DataFrame, k: int, num_partitions: int
) -> DataFrame:
    """Run kNN in each cell. `num_partitions` is explicit because Spark sizes partitions by bytes, not CPU cost."""
    id_type = dict(candidates.dtypes)["id"]
    columns = ["cell", "id", "position"]
    # Both sides share a lineage; toDF re-aliases the candidate columns to avoid ambiguous references.
    candidates_by_cell = (
        candidates.select(columns)
        .toDF(*columns)
        .repartition(num_partitions, "cell")
        .groupBy("cell")
    )
    return (
        queries.select(*columns, "radius")
        .repartition(num_partitions, "cell")
        .groupBy("cell")
        .cogroup(candidates_by_cell)
        .applyInPandas(
            _make_local_knn(k), f"id {id_type}, neighbour_id {id_type}, distance double"
        )
    )


def find_nearest_neighbours(
    df: DataFrame,
    key_col: str,
    coordinate_cols: list[str],
    k: int,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return the `k` nearest neighbours of each row as `key_col`, `place`, `neighbour_id` and `distance`.

    `key_col` must be unique and `coordinate_cols` finite. Distances are Euclidean, with ties broken
    by the smaller key. Rows at the same position share one search, and only the first `k + 1` of
    them are neighbour candidates.
    """
    k_with_self = k + 1
    if cell_size < k_with_self:
        raise ValueError(f"a cell must hold at least {k_with_self} points")
    points = materialize(
        df.select(col(key_col).alias("id"), array(*coordinate_cols).alias("position"))
    )
    candidates = get_top_n_per_group(points, ["position"], ["id"], k_with_self, "copy")
    indexed_points, splits_by_level = _partition_into_cells(
        candidates, len(coordinate_cols), cell_size
    )
    estimated_cells = indexed_points.count() // cell_size + 1
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(estimated_cells, parallelism), estimated_cells // _CELLS_PER_TASK
    )

    queries = indexed_points.where("copy = 1")
    local_radii = (
        _search_cells(queries, indexed_points, k_with_self, num_partitions)
        .groupBy("id")
        .agg(
            expr(f"IF(count(*) >= {k_with_self}, max(distance), NULL) AS local_radius")
        )
    )
    radius = (
        least("radius", "local_radius") * (1 + _RADIUS_TOLERANCE) + _RADIUS_TOLERANCE
    )
    expanded_queries = queries.join(local_radii, "id").withColumns(
        {"cell": expr("0L"), "radius": radius}
    )
    for splits in splits_by_level:
        expanded_queries = _assign_child_cells(expanded_queries, splits, "radius")

    candidate_pairs = _search_cells(
        expanded_queries, indexed_points, k_with_self, num_partitions
    )
    nearest = (
        get_top_n_per_group(
            candidate_pairs, ["id"], ["distance", "neighbour_id"], k_with_self, "place"
        )
        .groupBy("id")
        .agg(
            expr("sort_array(collect_list(struct(distance, neighbour_id))) AS nearest")
        )
        .join(queries, "id")
        .select("position", "nearest")
    )
    exclude_self_sql = (
        f"slice(filter(nearest, near -> near.neighbour_id <> id), 1, {k})"
    )
    return (
        join_aggregated(points, nearest, ["position"])
        .selectExpr("id", f"posexplode({exclude_self_sql}) AS (index, near)")
        .selectExpr(
            f"id AS `{key_col}`",
            "index + 1 AS place",
            "near.neighbour_id",
            "near.distance",
        )
    )
