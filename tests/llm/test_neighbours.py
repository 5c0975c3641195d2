import numpy as np
import pytest

from marginbook.llm import neighbours
from marginbook.llm.neighbours import nearest_neighbours
from marginbook.llm.projection_index import KdTree, ProjectionIndex, chi_square_quantile
from tests.llm.corpus import make_documents_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 12) == pytest.approx(21.026, abs=1e-3)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)


def test_kd_tree_yields_all_points_in_distance_order():
    points = np.random.default_rng(1).normal(size=(3000, 3))
    actual = np.concatenate(
        [batch for batch, _ in KdTree(points).nearest_first(points[7])]
    )
    assert (actual == np.argsort(((points - points[7]) ** 2).sum(1))).all()


def test_search_stops_early_on_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(200, 32)), 20, 0) + rng.normal(
        0, 0.05, (4000, 32)
    )
    index = ProjectionIndex(np.arange(4000), vectors, 12, 0)
    visited = []

    def spy_nearest_first(target):
        for batch in KdTree.nearest_first(index.tree, target):
            visited.extend(batch[0])
            yield batch

    monkeypatch.setattr(index.tree, "nearest_first", spy_nearest_first)
    ids, _ = index.search(0, vectors[0], 5, chi_square_quantile(0.95, 12))
    assert set(ids) < set(range(1, 20)) and len(visited) < 800


def test_recall_and_exact_scores_across_shards_and_blocks(spark):
    matrix = np.random.default_rng(3).normal(size=(2000, 48))
    vectors_df = make_documents_df(
        spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    actual = nearest_neighbours(
        vectors_df, queries_df, shard_rows=900, block_rows=60
    ).collect()
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(2000)
    assert len(actual) == 500
    assert all(
        abs(row.score - cosines[row.query_id, row.vec_id]) < 1e-12 for row in actual
    )
    assert (
        np.mean(
            [row.vec_id in np.argsort(-cosines[row.query_id])[:5] for row in actual]
        )
        >= 0.95
    )


def test_clustered_vectors_prune_most_shards_and_duplicates_cause_no_skew(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    matrix = np.repeat(rng.normal(size=(150, 32)), 20, 0) + rng.normal(
        0, 0.05, (3000, 32)
    )
    matrix[2000:] = matrix[2000]
    vectors_df = make_documents_df(
        spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA
    )
    search_stats = []
    original_visit = neighbours._visit

    def spy_visit(shards_df, visits_df, *args):
        shard_sizes = shards_df.groupBy("region", "salt").count().collect()
        search_stats.append(
            (
                visits_df.count(),
                len(shard_sizes),
                max(row["count"] for row in shard_sizes),
            )
        )
        return original_visit(shards_df, visits_df, *args)

    monkeypatch.setattr(neighbours, "_visit", spy_visit)
    actual = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), shard_rows=100
    ).collect()
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    fifth_best = np.sort(unit_vectors[::50] @ unit_vectors.T)[:, -6]
    assert len(actual) == 300
    assert (
        np.mean([row.score >= fifth_best[row.query_id // 50] - 1e-12 for row in actual])
        >= 0.95
    )
    n_visits, n_shards, max_shard_size = search_stats[1]
    assert n_visits < 60 * n_shards / 2 and max_shard_size < 150


def test_handles_ties_edge_case_rows_and_empty_input(spark):
    duplicates = [(n, [2.0, 0.0]) for n in range(300, 0, -1)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    edge_cases = [
        (None, [2.0, 0.0]),
        (1, [2.0, 0.0]),
        (400, [1e200, 0.0, 0.0]),
        (401, [3.0, 4.0, 0.0]),
    ]
    vectors_df = make_documents_df(
        spark,
        duplicates + edge_cases + list(enumerate(invalid_vectors, -6)),
        VECTOR_SCHEMA,
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 0 OR vec_id IN (2, 400)"), k=3
    )
    expected = [
        (2, 1, 1, 1.0),
        (2, 2, 3, 1.0),
        (2, 3, 4, 1.0),
        (400, 1, 401, pytest.approx(0.6)),
    ]
    assert sorted(map(tuple, neighbours_df.collect())) == expected
    assert nearest_neighbours(vectors_df.limit(0), vectors_df.limit(0)).collect() == []
