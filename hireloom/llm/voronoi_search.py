"""Exact top-k inner-product search, implemented as a k-nearest-neighbour join over Voronoi cells.

Based on Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012). An
extra coordinate maps all vectors onto the unit sphere, where a higher inner product means a shorter
distance (Bachrach et al., 2014). Queries and data are assigned to their nearest pivots. Per-cell
statistics bound the distance to a query's k-th neighbour, and a search of the query's own cell
tightens that bound. A vector is replicated only to the query groups for which it may lie within
the bound. Each group is then searched exactly, in blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from hireloom.llm.arrays import lengths_to_offsets, distinct
from hireloom.llm.corpus import hash_sample, deduplicate_by_key
from hireloom.operators.ranking import top_n_per_group
from hireloom.runtime import create_empty_df, ship_package, stage

MAX_PIVOTS = 1024
# Rounding errors in distances on the unit sphere stay far below this.
_TOLERANCE = 1e-6
_QUERIES_PER_TILE = 128


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    pivot_sample: int = 8192,
    group_queries: int = 8192,
    block_vectors: int = 16384,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for the `k` highest inner products of each query.

    `queries` has `query_id` and `vector`; `data` has `vec_id` and `vector`. Ties go to the smaller
    `vec_id`, and a query with fewer than `k` candidates gets them all. If both inputs hold integers,
    scores are exact integers; otherwise they are doubles. Shorter vectors are zero-padded.
    A row is dropped if its id or vector is null, a component is null or not finite, or its squared
    norm overflows the score type. Rows are deduplicated by id, keeping the greatest vector.
    Other columns are ignored, and the result is empty if either input is empty.

    Pivots are fitted on at most `pivot_sample` vectors. A task holds about `group_queries` queries
    and `block_vectors` vectors. These three tuning parameters do not affect the result.
    """
    if k < 1:
        raise ValueError(f"at least one neighbour must be asked for, not {k}")
    spark = data.sparkSession
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (queries, data)
    )
    score_type = "bigint" if is_integral else "double"
    queries, data = _filter_valid_vectors(
        queries, "query_id", score_type
    ), _filter_valid_vectors(data, "vec_id", score_type)
    count, dim, max_squared_norm = data.agg(
        F.count("*"), F.max(size("vector")), F.max(_squared_norm())
    ).first()
    if not count or queries.isEmpty():
        return create_empty_df(
            spark, f"query_id bigint, rank int, vec_id bigint, score {score_type}"
        )
    ship_package(spark)
    sphere = _SphereTransform(dim, math.sqrt(max_squared_norm) or 1.0)
    sample = sphere.lift_data(hash_sample(data, "id", pivot_sample).toArrow()["vector"])
    pivots = _fit_pivots(sample, min(math.isqrt(count), MAX_PIVOTS))
    pivots_bc = spark.sparkContext.broadcast(pivots)
    queries = stage(_assign_cells(queries, sphere.lift_queries, pivots_bc))
    data = stage(_assign_cells(data, sphere.lift_data, pivots_bc))

    def search(plan: _Plan) -> DataFrame:
        routed_queries, routed_data = plan.deal(
            queries, data, group_queries, block_vectors
        )
        bounds_bc = spark.sparkContext.broadcast(plan.reach)
        keys = ["group", "part", "block"]
        candidates_df = (
            routed_queries.groupBy(*keys)
            .cogroup(routed_data.groupBy(*keys))
            .applyInArrow(
                lambda query_batch, block: _search_block(
                    query_batch, block, bounds_bc.value, dim, k, skip_own_id
                ),
                f"query_id bigint, vec_id bigint, score {score_type}",
            )
        )
        ranked_df = top_n_per_group(
            candidates_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        return ranked_df.select("query_id", "rank", "vec_id", "score")

    plan = _Plan.of(queries, data, pivots, k + skip_own_id)
    local_kth_df = search(plan.at_home()).filter(col("rank") == k)
    _, search_radii = _compute_cell_stats(
        _compute_search_radii(queries, local_kth_df, sphere), len(pivots)
    )
    return search(plan.within(search_radii, pivots))


def _squared_norm() -> Column:
    return aggregate(
        col("vector").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, element_type: str) -> DataFrame:
    """Drop invalid vectors and deduplicate by id.

    One comparison suffices: a null component makes the norm null, and Spark orders NaN above infinity.
    """
    vectors_df = df.select(
        col(id_col).cast("bigint").alias("id"),
        col("vector").cast(f"array<{element_type}>"),
    )
    limit = 2.0**63 * (1 - _TOLERANCE) if element_type == "bigint" else math.inf
    return deduplicate_by_key(
        vectors_df.filter(_squared_norm() < limit), "id", "vector"
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack the vectors as matrix rows, truncated or zero-padded to `dim`."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    mask = np.arange(dim) < lengths[:, None]
    matrix = np.zeros(mask.shape, values.dtype)
    matrix[mask] = values[
        (lengths_to_offsets(lengths)[:-1, None] + np.arange(dim))[mask]
    ]
    return matrix


@dataclass(frozen=True)
class _SphereTransform:
    """Maps vectors onto the unit sphere, for data with at most `width` dimensions and a norm of at most `radius`."""

    width: int
    radius: float

    def lift_data(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        scaled = _to_matrix(vectors, self.width) / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def lift_queries(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        padded = np.pad(_to_matrix(vectors, self.width).astype(float), [(0, 0), (0, 1)])
        norms = np.linalg.norm(padded, axis=1, keepdims=True)
        return padded / np.where(norms > 0, norms, 1)


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _fit_pivots(
    sample: np.ndarray, num_pivots: int, num_iterations: int = 4
) -> np.ndarray:
    """Fit k-means centroids, ordered along a nearest-neighbour tour so that adjacent ids are nearby cells."""
    pivots = np.unique(sample[:num_pivots], axis=0)
    for _ in range(num_iterations):
        cell_ids = _pairwise_distances(sample, pivots).argmin(axis=1)
        pivots = np.stack(
            [sample[cell_ids == cell_id].mean(axis=0) for cell_id in distinct(cell_ids)]
        )
    distances = _pairwise_distances(pivots, pivots)
    tour = [0]
    while len(tour) < len(pivots):
        distances[:, tour[-1]] = np.inf
        tour.append(distances[tour[-1]].argmin())
    return pivots[tour]


def _assign_cells(df: DataFrame, transform, pivots: Broadcast) -> DataFrame:
    """Add the `cell` of each vector's nearest pivot and its `distance` from that pivot."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = _pairwise_distances(transform(batch["vector"]), pivots.value)
            with_cell = batch.append_column("cell", pa.array(distances.argmin(axis=1)))
            yield with_cell.append_column("distance", pa.array(distances.min(axis=1)))

    return df.mapInArrow(
        assign_batches, f"{df.schema.toDDL()}, cell bigint, distance double"
    )


def _compute_search_radii(
    queries: DataFrame, kth_df: DataFrame, sphere: _SphereTransform
) -> DataFrame:
    """Return each query's `cell` and the `distance` from its pivot beyond which no vector can match its k-th score."""
    scored_df = queries.join(kth_df.selectExpr("query_id AS id", "score"), "id", "left")
    scored_df = scored_df.withColumn("vector", F.slice("vector", 1, sphere.width))
    cosine = try_divide("score", sqrt(_squared_norm()) * sphere.radius)
    # The radius is unbounded if the query has a zero norm or fewer than k neighbours in its own cell.
    radius = coalesce(sqrt(F.abs(2 - 2 * cosine)), lit(math.inf))
    return scored_df.select("cell", (col("distance") + radius).alias("distance"))


@dataclass(frozen=True)
class _Plan:
    """Pruning bounds: query cell i needs only the vectors of cell j at least `reach[i, j]` from their pivot."""

    reach: np.ndarray
    query_counts: np.ndarray
    data_counts: np.ndarray
    data_radii: np.ndarray

    @classmethod
    def of(
        cls, queries: DataFrame, data: DataFrame, pivots: np.ndarray, k: int
    ) -> "_Plan":
        """Derive the bounds from per-cell statistics and the `k` vectors closest to each cell's pivot."""
        query_counts, query_radii = _compute_cell_stats(queries, len(pivots))
        nearest = top_n_per_group(
            data.select("cell", "distance"), ["cell"], ["distance"], k, "place"
        ).toArrow()
        cell_ids = nearest["cell"].to_numpy()
        distances = nearest["distance"].to_numpy()
        pivot_distances = _pairwise_distances(pivots, pivots)
        kth = [
            (
                np.partition(row[cell_ids] + distances, k - 1)[k - 1]
                if k <= len(cell_ids)
                else np.inf
            )
            for row in pivot_distances
        ]
        # By the triangle inequality, every query in a cell has k vectors within this distance.
        knn_bound = query_radii + kth
        return cls(
            pivot_distances - (query_radii + knn_bound + _TOLERANCE)[:, None],
            query_counts,
            *_compute_cell_stats(data, len(pivots)),
        )

    def at_home(self) -> "_Plan":
        """Return a plan that searches only each query's own cell."""
        return replace(self, reach=np.where(np.eye(len(self.reach)), -np.inf, np.inf))

    def within(self, search_radii: np.ndarray, pivots: np.ndarray) -> "_Plan":
        """Return a tighter plan that prunes vectors beyond `search_radii[i]` from the pivot of query cell i."""
        return replace(
            self,
            reach=np.maximum(
                self.reach,
                _pairwise_distances(pivots, pivots)
                - (search_radii + _TOLERANCE)[:, None],
            ),
        )

    def deal(
        self,
        queries: DataFrame,
        data: DataFrame,
        group_queries: int,
        block_vectors: int,
    ) -> tuple[DataFrame, DataFrame]:
        """Replicate queries and data to the tasks that need them, keyed by `group`, `part` and `block`.

        Neighbouring cells form a group. Its queries are split into parts and its vectors into
        blocks, so a skewed cell is spread over many tasks. The two broadcast routing tables have at
        most one row per pivot and one row per pair of pivots, respectively.
        """
        query_cells = np.flatnonzero(self.query_counts)
        _, group_starts, group_ids = np.unique(
            lengths_to_offsets(self.query_counts[query_cells])[:-1] // group_queries,
            return_index=True,
            return_inverse=True,
        )
        lower_bounds = np.minimum.reduceat(self.reach[query_cells], group_starts)
        is_needed = (self.data_counts > 0) & (self.data_radii >= lower_bounds)
        num_parts = np.maximum(
            np.rint(
                np.add.reduceat(self.query_counts[query_cells], group_starts)
                / group_queries
            ),
            1,
        )
        num_blocks = np.maximum(
            np.ceil(is_needed @ self.data_counts / block_vectors), 1
        )

        def build_routes(groups: np.ndarray, cells: np.ndarray) -> DataFrame:
            columns = {
                "group": groups,
                "cell": cells,
                "reach": lower_bounds[groups, cells],
            }
            sizes = {
                "parts": num_parts[groups].astype(np.int64),
                "blocks": num_blocks[groups].astype(np.int64),
            }
            return broadcast(
                data.sparkSession.createDataFrame(pa.table(columns | sizes))
            )

        def salt_and_replicate(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> DataFrame:
            salt = pmod(xxhash64("id"), col(f"{salt_col}s")).alias(salt_col)
            replica = explode(sequence(lit(0), col(f"{replica_col}s") - 1)).alias(
                replica_col
            )
            return df.select("id", "vector", "cell", "distance", "group", salt, replica)

        candidates_df = data.join(build_routes(*np.nonzero(is_needed)), "cell").filter(
            "distance >= reach"
        )
        return salt_and_replicate(
            queries.join(build_routes(group_ids, query_cells), "cell"), "part", "block"
        ), salt_and_replicate(candidates_df, "block", "part")


def _compute_cell_stats(df: DataFrame, num_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row count and radius of each cell."""
    counts = np.zeros(num_cells, np.int64)
    radii = np.zeros(num_cells)
    for cell, count, radius in (
        df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[cell], radii[cell] = count, radius
    return counts, radii


def _search_block(
    queries: pa.Table,
    block: pa.Table,
    lower_bounds: np.ndarray,
    dim: int,
    k: int,
    skip_own_id: bool,
) -> pa.Table:
    """Return each query's top-scoring vectors in one block, processing neighbouring queries in tiles."""
    queries = queries.sort_by("cell")
    block = block.sort_by("id")
    vectors = _to_matrix(block["vector"], dim)
    vec_ids = block["id"].to_numpy()
    cell_ids = block["cell"].to_numpy()
    distances = block["distance"].to_numpy()
    tile_results = [(vec_ids[:0], vec_ids[:0], np.zeros(0, vectors.dtype))]
    for tile in queries.to_batches(_QUERIES_PER_TILE):
        candidates = np.flatnonzero(
            distances
            >= lower_bounds[tile["cell"].to_numpy()].min(axis=0, initial=np.inf)[
                cell_ids
            ]
        )
        if len(candidates):
            scores = _inner_products(
                _to_matrix(tile["vector"], dim), vectors[candidates]
            )
            row, column = np.nonzero(
                _top_k_mask(scores, min(k + skip_own_id, len(candidates)))
            )
            tile_results.append(
                (
                    tile["id"].to_numpy()[row],
                    vec_ids[candidates[column]],
                    scores[row, column],
                )
            )
    query_id, vec_id, score = map(np.concatenate, zip(*tile_results))
    top_k = pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})
    return top_k.filter(query_id != vec_id) if skip_own_id else top_k


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute all pairwise inner products.

    Doubles are much faster than integers, and equally exact as long as every sum stays below 2^53.
    """
    upper_bound = (
        float(np.abs(queries).max(initial=0))
        * float(np.abs(vectors).max(initial=0))
        * queries.shape[1]
    )
    if upper_bound >= 2**53:
        return queries @ vectors.T
    return (queries.astype(float) @ vectors.astype(float).T).astype(vectors.dtype)


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the `k` highest scores in each row, breaking ties by lowest column index."""
    kth = np.partition(scores, -k, axis=1)[:, [-k]]
    above, tied = scores > kth, scores == kth
    return above | (
        tied & (np.cumsum(tied, axis=1) <= k - above.sum(axis=1, keepdims=True))
    )
