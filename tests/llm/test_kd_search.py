import math

import numpy as np
import pytest

from playmart.llm import queries
from playmart.llm.kd_search import (
    Euclidean,
    InnerProduct,
    KdTree,
    best_first_search,
    quantize_vector,
    top_k,
)
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import to_sorted_rows

SCORE_FUNCTIONS = {
    InnerProduct: lambda query, point: sum(a * b for a, b in zip(query, point)),
    Euclidean: lambda query, point: -sum((a - b) ** 2 for a, b in zip(query, point)),
}


def brute_force_top_k(query_vectors, points, k, metric=InnerProduct):
    neighbors = []
    for query_id, query in query_vectors:
        ranked = sorted(
            (-SCORE_FUNCTIONS[metric](query, point), vec_id)
            for vec_id, point in points
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, -cost)
            for rank, (cost, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return sorted(neighbors)


def create_vectors_df(spark, rows, element_type="bigint"):
    return spark.createDataFrame(
        rows, f"vec_id bigint, embedding array<{element_type}>"
    )


def test_query_matches_brute_force(spark, small_folder):
    rows = table(small_folder, "embeddings")
    points = [
        (row["vec_id"], [math.floor(64 * x) for x in row["embedding"]]) for row in rows
    ]
    result = queries.nearest_vectors(spark, small_folder)
    assert [sql_type for _, sql_type in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert to_sorted_rows(result) == brute_force_top_k(
        [p for p in points if p[0] % 20 == 0], points, 20
    )


@pytest.mark.parametrize(
    ("metric", "k"), [(InnerProduct, 7), (Euclidean, 7), (InnerProduct, 150)]
)
def test_handles_ties_and_skew_across_shards_and_blocks(spark, metric, k):
    random_vectors = np.random.default_rng(1).integers(-4, 5, (600, 3)).tolist()
    points = [
        (n - 50, point if n % 3 else [4, 4, 4])
        for n, point in enumerate(random_vectors)
    ]
    sizes = {"shard_rows": 100, "block_rows": 20, "leaf_rows": 8}
    result = top_k(
        create_vectors_df(spark, points[::10]),
        create_vectors_df(spark, points),
        k,
        metric,
        **sizes,
    )
    assert to_sorted_rows(result) == brute_force_top_k(points[::10], points, k, metric)


def test_handles_invalid_vectors_duplicates_and_empty_input(spark):
    valid_rows = [(0, [1.0, -0.3]), (1, [0.5]), (2, []), (3, [0.0, -1.0, 9.0])]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (None, [9.0]),
    ]
    vectors = create_vectors_df(
        spark, valid_rows + invalid_rows + valid_rows[:2], "float"
    )
    vectors = with_conflicting_columns(
        vectors.withColumn("embedding", quantize_vector("embedding", 4))
    )
    result = top_k(vectors.filter("vec_id % 4 = 0"), vectors, 20)
    assert to_sorted_rows(result) == [(0, 1, 1, 8), (0, 2, 3, 8), (0, 3, 2, 0)]
    assert (
        top_k(vectors.limit(0), vectors, 3).isEmpty()
        and top_k(vectors, vectors.limit(0), 3).isEmpty()
    )
    with pytest.raises(TypeError):
        top_k(vectors, create_vectors_df(spark, valid_rows, "float"), 3)


def test_scores_are_exact_beyond_float_precision(spark):
    points = [(n, [2**30, n]) for n in range(1, 6)]
    vectors = create_vectors_df(spark, points)
    assert to_sorted_rows(top_k(vectors, vectors, 2)) == brute_force_top_k(
        points, points, 2
    )


def test_bounds_and_score_thresholds_prune_most_points():
    class CountingEuclidean(Euclidean):
        scored = 0

        @classmethod
        def scores(cls, queries, points):
            cls.scored += len(queries) * len(points)
            return super().scores(queries, points)

    points = np.random.default_rng(2).integers(0, 10_000, (20_000, 3)).astype(float)
    ids = np.arange(len(points))
    tree = KdTree(points, 32)
    search_args = (tree, points, ids, points[:1], ids[:1])
    scores, _ = best_first_search(
        *search_args, np.array([-math.inf]), 5, CountingEuclidean
    )
    assert (
        scores[0].tolist()
        == sorted(Euclidean.scores(points[:1], points[1:])[0])[:-6:-1]
    )
    scored_without_threshold, CountingEuclidean.scored = CountingEuclidean.scored, 0
    best_first_search(*search_args, np.array([-1.0]), 5, CountingEuclidean)
    assert CountingEuclidean.scored < scored_without_threshold < len(points) / 50
