"""Exact top-k search over integer vectors, using one k-d tree per shard.

Candidates are hash-partitioned into shards and queries into blocks, so a task holds one of each.
Each query first searches a single shard. Its k-th best score there becomes the threshold (the
``floor`` column) for all other shards, which prune bounding boxes that cannot reach it and return
no matches below it.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from playmart.llm.workers import ship_library
from playmart.operators.ranking import top_per_group
from playmart.scratch import materialize

_MIN_SCORE = -(2**63)


def quantize_vector(vector_column: str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``; return null if any is null or non-finite."""
    values = col(vector_column).cast("array<double>")
    all_finite = forall(values, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(values, lambda x: floor(scale * x)))


class InnerProduct:
    """Scores a candidate by its inner product with the query."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the score matrix, with one row per query."""
        return queries @ points.T

    @staticmethod
    def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score within a bounding box."""
        return np.maximum(queries * low, queries * high).sum(axis=1)

    @staticmethod
    def magnitude(query: np.ndarray, point: np.ndarray) -> float:
        """Return a bound on all intermediate sums, given the largest absolute components."""
        return query @ point


class Euclidean:
    """Scores a candidate by its negative squared distance from the query."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the score matrix, with one row per query."""
        return (
            2 * queries @ points.T
            - (queries**2).sum(axis=1)[:, None]
            - (points**2).sum(axis=1)
        )

    @staticmethod
    def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score within a bounding box."""
        return -((queries - queries.clip(low, high)) ** 2).sum(axis=1)

    @staticmethod
    def magnitude(query: np.ndarray, point: np.ndarray) -> float:
        """Return a bound on all intermediate sums, given the largest absolute components."""
        return ((query + point) ** 2).sum()


Metric = type[InnerProduct] | type[Euclidean]


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = InnerProduct,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = 16_384,
    block_rows: int = 8_192,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need integer ids and integer vectors, e.g. from :func:`quantize_vector`. Scores are
    exact and must fit in 64 bits. Ties go to the smaller id, and candidates with the query's own id
    are excluded. ``shard_rows``, ``block_rows`` and ``leaf_rows`` bound task memory and do not
    affect the result.

    Rows with a null id, vector or component are skipped. Shorter vectors, including empty ones, are
    zero-padded. Duplicate rows count once, but different vectors with the same id are separate
    rows. Other columns are ignored, and an empty input produces an empty result.
    """
    ship_library(queries.sparkSession)
    points = materialize(
        _select_valid_vectors(candidates, id_column, vector_column), "points"
    )
    valid_queries = _select_valid_vectors(queries, id_column, vector_column).withColumn(
        "query", monotonically_increasing_id()
    )
    valid_queries = materialize(valid_queries, "queries")
    num_shards = max(math.ceil(points.count() / shard_rows), 1)
    num_blocks = max(math.ceil(valid_queries.count() / block_rows), 1)
    points = points.withColumn("shard", _hash_partition_id("shard", num_shards))
    search = _TileSearch(k, metric, leaf_rows)

    initial_shard = _hash_partition_id("home", num_shards)
    first_pass_queries = valid_queries.withColumns(
        {"shard": initial_shard, "floor": lit(_MIN_SCORE)}
    )
    matches = search.over(
        first_pass_queries, points, math.ceil(num_blocks / num_shards)
    )
    if num_shards > 1:
        matches = materialize(matches, "first-matches")
        thresholds = matches.groupBy("query").agg(
            F.min("score").alias("floor"), F.count("*").alias("n")
        )
        second_pass_queries = (
            valid_queries.join(thresholds.filter(col("n") == k), "query", "left")
            .withColumn("floor", coalesce("floor", lit(_MIN_SCORE)))
            .withColumn("shard", _explode_partition_ids(num_shards))
            .filter(col("shard") != initial_shard)
        )
        matches = matches.union(search.over(second_pass_queries, points, num_blocks))
    top_matches = top_per_group(matches, ["query"], [desc("score"), "vec_id"], k)
    return top_matches.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = rows.select(
        col(id_column).cast("bigint").alias("id"), col(vector_column).alias("vector")
    )
    if not vectors.dtypes[1][1].endswith("int>"):
        raise TypeError(f"{vector_column} must hold integers; see quantized()")
    return (
        vectors.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .withColumn("vector", col("vector").cast("array<bigint>"))
        .distinct()
    )


def _hash_partition_id(seed: str, num_partitions: int) -> Column:
    return pmod(xxhash64(lit(seed), "id", "vector"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


class KdTree:
    """A k-d tree over ``rows`` of a matrix.

    Each node stores a tight bounding box and splits at the median of its widest dimension.
    """

    def __init__(
        self, matrix: np.ndarray, leaf_rows: int, rows: np.ndarray | None = None
    ):
        self.rows = np.arange(len(matrix)) if rows is None else rows
        points = matrix[self.rows]
        self.low = points.min(axis=0)
        self.high = points.max(axis=0)
        self.children = []
        if len(points) > leaf_rows:
            mid = len(points) // 2
            partitioned = self.rows[
                points[:, (self.high - self.low).argmax()].argpartition(mid)
            ]
            self.children = [
                KdTree(matrix, leaf_rows, part) for part in np.split(partitioned, [mid])
            ]

    def leaves(self) -> Iterator[np.ndarray]:
        """Yield the row indices of each leaf."""
        if not self.children:
            yield self.rows
        for child in self.children:
            yield from child.leaves()


def best_first_search(
    tree: KdTree,
    points: np.ndarray,
    point_ids: np.ndarray,
    queries: np.ndarray,
    query_ids: np.ndarray,
    thresholds: np.ndarray,
    k: int,
    metric: Metric,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the scores and row indices of each query's top ``k`` points.

    Queries traverse the tree as a batch, highest mean bound first. Each query prunes nodes whose
    bound is below its current k-th score. Ties go to the earlier row. If fewer than ``k`` points
    meet the threshold, the remaining slots hold the sentinel index ``len(points)``.
    """
    scores = np.repeat(thresholds[:, None], k, axis=1)
    rows = np.full(scores.shape, len(points))
    tiebreaker = count()
    heap = []

    def push_node(node: KdTree, active: np.ndarray) -> None:
        bounds = metric.bounds(queries[active], node.low, node.high)
        heapq.heappush(heap, (-bounds.mean(), next(tiebreaker), node, active, bounds))

    push_node(tree, np.arange(len(queries)))
    while heap:
        _, _, node, active, bounds = heapq.heappop(heap)
        active = active[bounds >= scores[active, -1]]
        if not len(active):
            continue
        if node.children:
            for child in node.children:
                push_node(child, active)
            continue
        leaf_scores = metric.scores(queries[active], points[node.rows])
        eligible = (leaf_scores >= scores[active, -1:]) & (
            point_ids[node.rows] != query_ids[active, None]
        )
        query_mask = eligible.any(axis=1)
        point_mask = eligible.any(axis=0)
        active, selection = active[query_mask], np.ix_(query_mask, point_mask)
        all_scores = np.hstack(
            [scores[active], np.where(eligible, leaf_scores, _MIN_SCORE)[selection]]
        )
        all_rows = np.hstack(
            [rows[active], np.where(eligible, node.rows, len(points))[selection]]
        )
        order = np.lexsort((-all_rows, all_scores))[:, : -k - 1 : -1]
        scores[active] = np.take_along_axis(all_scores, order, axis=1)
        rows[active] = np.take_along_axis(all_rows, order, axis=1)
    return scores, rows


@dataclass(frozen=True)
class _TileSearch:
    k: int
    metric: Metric
    leaf_rows: int

    def over(self, queries: DataFrame, points: DataFrame, num_blocks: int) -> DataFrame:
        """Return the top matches for each query row within its assigned shard."""
        queries = queries.withColumn(
            "block", _hash_partition_id("block", num_blocks)
        ).groupBy("shard", "block")
        points = points.withColumn("block", _explode_partition_ids(num_blocks)).groupBy(
            "shard", "block"
        )
        return queries.cogroup(points).applyInArrow(
            lambda block, shard: self._search(block, shard),
            "query bigint, query_id bigint, vec_id bigint, score bigint",
        )

    def _search(self, block: pa.Table, shard: pa.Table) -> pa.Table:
        matches = [np.empty((4, 0), np.int64)]
        if len(block) and len(shard):
            shard = shard.sort_by("id")
            queries, points = self._matrices(block["vector"], shard["vector"])
            point_ids = shard["id"].to_numpy()
            tree = KdTree(points, self.leaf_rows)
            query_keys = block["query"].to_numpy()
            query_ids = block["id"].to_numpy()
            thresholds = block["floor"].to_numpy().astype(points.dtype)
            # Batch nearby queries, since they tend to visit the same nodes.
            for batch in KdTree(queries, self.leaf_rows).leaves():
                query_args = (queries[batch], query_ids[batch], thresholds[batch])
                scores, rows = best_first_search(
                    tree, points, point_ids, *query_args, self.k, self.metric
                )
                is_match = rows < len(points)
                query_rows = batch[is_match.nonzero()[0]]
                match_scores = scores[is_match].astype(np.int64)
                matches.append(
                    [
                        query_keys[query_rows],
                        query_ids[query_rows],
                        point_ids[rows[is_match]],
                        match_scores,
                    ]
                )
        return pa.table(
            list(np.hstack(matches)), ["query", "query_id", "vec_id", "score"]
        )

    def _matrices(self, *columns: pa.ChunkedArray) -> list[np.ndarray]:
        """Convert vector columns to zero-padded matrices of equal width.

        Uses floats, which multiply faster, when the results are guaranteed to be exact.
        """
        lengths = [pc.list_value_length(column).to_numpy() for column in columns]
        width = max(1, *(sizes.max() for sizes in lengths))
        matrices = [np.zeros((len(sizes), width), np.int64) for sizes in lengths]
        for matrix, sizes, column in zip(matrices, lengths, columns):
            matrix[np.arange(width) < sizes[:, None]] = pc.list_flatten(
                column
            ).to_numpy()
        magnitude = self.metric.magnitude(
            *(abs(m.astype(float)).max(axis=0) for m in matrices)
        )
        if magnitude >= 2**63:
            raise OverflowError(
                "scores may not fit 64 bits; quantize with a smaller scale"
            )
        return (
            [matrix.astype(float) for matrix in matrices]
            if magnitude < 2**53
            else matrices
        )
