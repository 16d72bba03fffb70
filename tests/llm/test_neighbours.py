"""Tests for approximate nearest-neighbour search using random-projection forests."""

import heapq
import tracemalloc
from itertools import product
from math import inf, isfinite, nan
from unittest import mock

import numpy as np
import pytest

from erario.llm import neighbours, queries
from erario.llm.kernels.forest import RandomProjectionForest
from erario.llm.neighbours import ForestConfig, measure_recall, nearest_neighbours
from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import stored, with_conflicting_columns


def make_vectors_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id BIGINT, embedding ARRAY<DOUBLE>")


def validate_and_compute_recall(result, vectors, k):
    """Validate the ranks and scores of a result that queries every twentieth vector, and return recall@k."""
    rows, hits = sorted(collect_rows(result)), []
    for query_id in (vec_id for vec_id in vectors if vec_id % 20 == 0):
        exact = [
            row[2:]
            for row in brute_force.find_nearest_neighbours(
                vectors, query_id, len(vectors)
            )
        ]
        query_rows = [row for row in rows if row[0] == query_id]
        matches = [row[2:] for row in query_rows]
        assert [row[1] for row in query_rows] == list(range(1, k + 1))
        assert matches == [match for match in exact if match in matches]
        hits += [match in matches for match in exact[:k]]
    assert len(rows) == len(hits)
    return np.mean(hits)


def get_candidates_after_each_leaf(forest, query):
    """Yield the cumulative candidate set after each leaf of a best-first search with one shared priority queue."""
    scaled = query / np.abs(query).max()
    projections = forest._directions @ (scaled / np.linalg.norm(scaled))
    queue = [(0.0, tree, 1) for tree in range(len(projections))]
    candidates = set()
    while queue:
        cost, tree, node = heapq.heappop(queue)
        for projection in projections[tree, node.bit_length() - 1 :]:
            margin = float(projection - forest._cuts[tree, node])
            node = 2 * node + (margin >= 0)
            heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
        candidates = candidates | set(
            forest._leaves[(tree - 1) * forest._cuts.shape[1] + node].tolist()
        )
        yield candidates


def test_query_has_high_recall_against_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = stored(data_dir, "embeddings", "vec_id", "embedding")
    assert (
        validate_and_compute_recall(
            queries.similar_embeddings(spark, data_dir), vectors, 20
        )
        >= 0.95
    )


def test_recall_across_shards_with_varying_norms_and_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_VALUES", 10_000)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 50)
    rng = np.random.default_rng(1)
    points = rng.standard_normal((2_400, 16)) * rng.lognormal(0, 0.5, (2_400, 1))
    points[::3] = 3 * points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = make_vectors_df(spark, vectors.items())
    query_df = vectors_df.where("vec_id % 20 = 0")
    result = nearest_neighbours(
        vectors_df, query_df, 10, ForestConfig(n_trees=8, leaf_rows=16)
    )
    assert (
        0.9
        <= validate_and_compute_recall(result, vectors, 10)
        == pytest.approx(measure_recall(result, vectors_df, query_df, 10))
    )


def test_clustered_vectors_need_fewer_leaves_for_target_recall():
    rng = np.random.default_rng(2)
    scattered = rng.standard_normal((10_000, 32))
    clustered = rng.standard_normal((200, 32)).repeat(50, axis=0) + 0.1 * scattered
    n_leaves_clustered, n_leaves_scattered = (
        RandomProjectionForest(points, 16, 64, seed=0).leaves_for_recall(10, 0.97)
        for points in (clustered, scattered)
    )
    assert 5 * n_leaves_clustered < n_leaves_scattered


@pytest.mark.parametrize("n_vectors", [1, 2, 9, 150])
def test_search_matches_priority_queue_reference_with_duplicate_vectors(n_vectors):
    points = np.random.default_rng(3).choice([-2.0, -1.0, 1.0, 3.0], (n_vectors, 24))
    points[::3] = points[0]
    forest = RandomProjectionForest(points, n_trees=3, leaf_rows=4, seed=0)

    def get_top_k(rows, query_idx):
        return sorted(
            rows - {query_idx}, key=lambda row: (-points[row] @ points[query_idx], row)
        )[:5]

    traces = [list(get_candidates_after_each_leaf(forest, query)) for query in points]
    for n_leaves in (1, 7, 1_000):
        results = forest.search(
            [(query, np.array([i])) for i, query in enumerate(points)], 5, n_leaves
        )
        for i, (rows, scores) in zip(range(n_vectors), results, strict=True):
            candidates = next(
                (seen for seen in traces[i][n_leaves - 1 :] if len(seen) > 5),
                traces[i][-1],
            )
            assert rows.tolist() == get_top_k(candidates, i)
            assert scores.tolist() == (points[rows] @ points[i]).tolist()

    probes = set(np.linspace(0, n_vectors - 1, 64).astype(int).tolist())
    leaves_needed = [
        1 + sum(row not in seen for seen in traces[i])
        for i in probes
        for row in get_top_k(traces[i][-1], i)
    ]
    for recall in (0.5, 0.97, 1):
        assert forest.leaves_for_recall(5, recall) == np.quantile(
            leaves_needed or [1], recall, method="higher"
        )


def test_search_batches_tree_traversal_and_avoids_copying_large_candidate_sets():
    points = np.random.default_rng(4).standard_normal((2_000, 64))
    forest = RandomProjectionForest(points, n_trees=4, leaf_rows=64, seed=0)

    class SpyArray(np.ndarray):
        take = mock.Mock()

    forest.vectors = points.view(SpyArray)
    with mock.patch.object(
        forest, "_leaves_in_order", wraps=forest._leaves_in_order
    ) as traversal_spy:
        results = list(
            forest.search(
                [(points[i], np.array([i])) for i in range(64)], 10, n_leaves=20
            )
        )
    assert (len(results), traversal_spy.call_count, SpyArray.take.call_count) == (
        64,
        4,
        0,
    )


def test_build_and_search_peak_memory_is_below_twice_input_size():
    points = np.random.default_rng(6).standard_normal((20_000, 64))
    tracemalloc.start()
    try:
        forest = RandomProjectionForest(points, n_trees=32, leaf_rows=128, seed=0)
        list(
            forest.search(
                [(points[i], np.array([i])) for i in range(100)], 20, n_leaves=200
            )
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 2 * points.nbytes


def test_single_query_block_avoids_shard_replication_and_matches_smaller_blocks(
    spark, monkeypatch
):
    points = list(
        enumerate(np.random.default_rng(5).standard_normal((800, 16)).tolist())
    )
    edge_cases = [
        (None, points[0][1]),
        (1, None),
        (2, []),
        points[3],
        (4, points[5][1]),
    ]
    df = make_vectors_df(spark, points + edge_cases)
    result = nearest_neighbours(df, df, 5, ForestConfig(n_trees=4, leaf_rows=16))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange SinglePartition") == 2

    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 300)
    assert_same_rows(
        result,
        collect_rows(
            nearest_neighbours(df, df, 5, ForestConfig(n_trees=4, leaf_rows=16))
        ),
    )


@pytest.mark.parametrize("kind", ["FLOAT", "DOUBLE"])
def test_filters_invalid_vectors_without_higher_order_functions(spark, kind):
    values = [None, nan, inf, -inf, 0.0, -0.0, 1e-40, -3e38]
    points = [
        None,
        *(
            list(point)
            for length in range(4)
            for point in product(values, repeat=length)
        ),
    ]
    vectors_df = spark.createDataFrame(
        [(None, [1.0]), *enumerate(points)], f"vec_id BIGINT, embedding ARRAY<{kind}>"
    )
    valid_df = neighbours._filter_valid_vectors(vectors_df)
    assert (
        "lambdafunction" not in valid_df._jdf.queryExecution().executedPlan().toString()
    )
    finite_ids = [
        n
        for n, point in enumerate(points)
        if point and all(x is not None and isfinite(x) for x in point)
    ]
    assert_same_rows(
        valid_df.select("vec_id"), [(n,) for n in finite_ids if any(points[n])]
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [-inf, 1.0]]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (2, [0.5, 0.0]),
        (4, [-1.0, 0.0]),
    ]
    rows += [(None, [9.0, 9.0]), (5, [9.0, 9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = with_conflicting_columns(make_vectors_df(spark, rows))
    result = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id NOT BETWEEN 2 AND 4")
    )
    assert_same_rows(result, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)])
