import math
from collections import defaultdict

import numpy as np
import pytest

from tablewright.llm import neighbours, queries
from tablewright.llm.forest import Forest
from tablewright.sources.tables import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, rows_of, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def cosine_similarity(a, b):
    return math.fsum(x / math.hypot(*a) * (y / math.hypot(*b)) for x, y in zip(a, b))


def brute_force_knn(rows, query_rows, k):
    for query_id, query in query_rows:
        scores = {
            vec_id: cosine_similarity(query, vector)
            for vec_id, vector in rows
            if vec_id != query_id
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda i: (-scores[i], i))[:k], 1
        ):
            yield query_id, rank, vec_id, scores[vec_id]


def test_nearest_leaves_starts_with_query_leaves_and_visits_all():
    points = np.random.default_rng(8).normal(size=(200, 6)).astype(np.float32)
    forest = Forest.fit(points, trees=3, depth=4, seed=1)
    leaves = forest.leaves(points)
    assert np.bincount(leaves.ravel()).max() <= 15
    query = points[:2].mean(axis=0)
    visit_order = list(forest.nearest_leaves(query))
    assert visit_order[:3] == list(forest.leaves(query[None])[0]) and sorted(
        visit_order
    ) == list(range(48))


def test_exhaustive_search_is_exact_with_ties_duplicates_and_invalid_rows(
    spark, as_if_large
):
    rng = np.random.default_rng(9)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(80)]
    rows += [(100 + i, rows[0][1]) for i in range(40)] + [
        (200, [1e200, 0.0, 1e199, 0.0])
    ]
    invalid = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 0.0, 0.0],
        [math.nan] * 4,
        [math.inf, 1.0, 1.0, 1.0],
        [1.0, 2.0],
    ]
    input_rows = [*rows, rows[1], rows[1], *enumerate(invalid, 300), (None, [1.0] * 4)]
    vectors = with_conflicting_columns(
        create_small_df(spark, input_rows, VECTORS_SCHEMA),
        "id",
        "vector",
        "leaves",
        "score",
    )
    index = neighbours.build_index(
        vectors, neighbours.IndexConfig(trees=2, block_rows=16)
    )
    assert index.count == index.rows.count() == len(rows) + 2
    assert_rows_equal(
        neighbours.search(index, vectors, 3, leaves=1000),
        brute_force_knn(rows, rows, 3),
    )


def test_tuning_on_sample_of_clustered_vectors_reaches_target_recall(spark):
    rng = np.random.default_rng(10)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=5000)] + 0.4 * rng.normal(
        size=(5000, 16)
    )
    vectors = create_small_df(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    index = neighbours.build_index(
        vectors, neighbours.IndexConfig(sample_values=16 * 1000, tuning_queries=100)
    )
    query_vectors = vectors.where("vec_id % 5 = 0")
    exact = neighbours.exact_search(index, query_vectors, 5)
    assert neighbours.recall(neighbours.search(index, query_vectors, 5), exact) >= 0.9
    assert (
        0.2
        < neighbours.recall(neighbours.search(index, query_vectors, 5, leaves=1), exact)
        < 1
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_other_vectors_when_k_exceeds_index_size(spark, count):
    rows = [(i, [1.0, float(i)]) for i in range(count)]
    vectors = create_small_df(spark, rows, VECTORS_SCHEMA)
    assert_rows_equal(
        neighbours.search(neighbours.build_index(vectors), vectors, 5),
        brute_force_knn(rows, rows, 5),
    )


def test_recall_and_exact_scores_on_sample_data(spark, sample_dir):
    vectors = {
        row.vec_id: row.embedding
        for row in table(sample_dir, "embeddings")
        if row.embedding
    }
    query_rows = [
        (vec_id, vector) for vec_id, vector in vectors.items() if vec_id % 50 == 0
    ]
    actual = sorted(rows_of(queries.nearest_neighbours(spark, sample_dir)))
    rankings = defaultdict(list)
    assert [row[:2] for row in actual] == [
        (vec_id, rank) for vec_id, _ in sorted(query_rows) for rank in range(1, 6)
    ]
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            cosine_similarity(vectors[query_id], vectors[vec_id]), abs=1e-14
        )
        rankings[query_id].append((-score, vec_id))
    assert all(ranking == sorted(ranking) for ranking in rankings.values())
    exact = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(vectors.items(), query_rows, 5)
    }
    assert len(
        exact & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.9 * len(exact)
