"""Tests for NN-Descent embedding groups against a brute-force pairwise comparison."""

import numpy as np

from corate.llm import nn_descent, tiles
from corate.llm.nn_descent import NNDescent
from corate.llm.vector_search import tree_neighbours
from tests.llm.samples import with_conflicting_columns
from tests.samples import INF, NAN, create_df, collect_sorted

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def create_embeddings_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    )


def make_vector_cluster(seed: int, size: int, noise: float) -> np.ndarray:
    sample_normal = np.random.default_rng(seed).standard_normal
    return sample_normal(32) + noise * sample_normal((size, 32))


def brute_force_components(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.98) & (labels[:, None] == labels)
    components = np.arange(len(vectors))
    while (
        (propagated := np.where(adjacency, components, len(vectors)).min(axis=1))
        < components
    ).any():
        components = propagated
    return [
        (i, adjacency[i].sum() - 1, components[i], components[i] == i)
        for i in range(len(vectors))
    ]


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_SIZE", 100)
    arc = np.pad(
        [[np.cos(angle), np.sin(angle)] for angle in np.arange(30) * 0.15],
        ((0, 0), (0, 30)),
    )
    pairs = [make_vector_cluster(seed, 2, 0.1) for seed in range(10, 150)]
    vectors = np.vstack(
        [
            make_vector_cluster(1, 350, 0.13),
            make_vector_cluster(2, 40, 0),
            make_vector_cluster(2, 3, 0.05),
            make_vector_cluster(3, 200, 9),
            arc,
            *pairs,
        ]
    )
    vectors = np.random.default_rng(0).permutation(vectors)
    labels = (np.arange(len(vectors)) % 10 == 7).astype(int)
    result = NNDescent().groups(
        create_embeddings_df(
            spark, list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
        )
    )
    assert collect_sorted(result, *COLUMNS) == brute_force_components(vectors, labels)
    assert result.first().audited_recall == 1


def test_descent_finds_missing_edges_and_failed_recall_audit_adds_trees(
    spark, monkeypatch
):
    requested_trees = []

    def low_recall_neighbours(points, trees, *_):
        requested_trees.append(trees)
        star_edges = [(node, 39, 0.99) for node in range(39)]
        return create_df(
            spark,
            star_edges if trees.start else [],
            "node bigint, other bigint, cosine double",
        )

    monkeypatch.setattr(nn_descent, "tree_neighbours", low_recall_neighbours)
    rows = [
        (i, vector, 0)
        for i, vector in enumerate(make_vector_cluster(1, 40, 0.02).tolist())
    ]
    groups = NNDescent(max_neighbours=64).groups(create_embeddings_df(spark, rows))
    assert collect_sorted(groups, *COLUMNS) == [(i, 39, 0, i == 0) for i in range(40)]
    assert requested_trees == [range(8), range(8, 16)]


def test_isolated_pairs_missed_by_trees_are_found_via_distant_neighbours(
    spark, monkeypatch
):
    monkeypatch.setattr(
        nn_descent,
        "tree_neighbours",
        lambda *args: tree_neighbours(*args).filter("cosine < 0.98"),
    )
    vectors = np.vstack(
        [
            make_vector_cluster(3, 30, 9),
            *(make_vector_cluster(seed, 2, 0.05) for seed in range(10, 15)),
        ]
    )
    expected = brute_force_components(vectors, np.zeros(40, int))
    assert sum(row[1] for row in expected) == 10
    rows = [(i, vector, 0) for i, vector in enumerate(vectors.tolist())]
    assert (
        collect_sorted(NNDescent().groups(create_embeddings_df(spark, rows)), *COLUMNS)
        == expected
    )


def test_recall_audit_detects_missed_pair_despite_dense_cluster(spark, monkeypatch):
    def low_recall_neighbours(points, trees, *args):
        return tree_neighbours(
            points if trees.start else points.filter("node < 300"), trees, *args
        )

    monkeypatch.setattr(nn_descent, "tree_neighbours", low_recall_neighbours)
    vectors = np.vstack(
        [make_vector_cluster(1, 300, 0.02), make_vector_cluster(2, 2, 0.02)]
    )
    rows = [(i, vector, 0) for i, vector in enumerate(vectors.tolist())]
    groups = NNDescent(audit_stride=1).groups(create_embeddings_df(spark, rows))
    assert collect_sorted(groups, *COLUMNS) == brute_force_components(
        vectors, np.zeros(302, int)
    )


def test_single_edge_merges_two_dense_clusters(spark):
    angles = np.concatenate(
        [np.linspace(0, 0.05, 300), np.linspace(0.2503, 0.3003, 300)]
    )
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    labels = np.zeros(600, int)
    expected = brute_force_components(vectors, labels)
    assert sum(row[1] for row in expected) == 2 * 300 * 299 + 2
    rows = [(i, vector, 0) for i, vector in enumerate(vectors.tolist())]
    assert (
        collect_sorted(NNDescent().groups(create_embeddings_df(spark, rows)), *COLUMNS)
        == expected
    )


def test_invalid_or_incomparable_vectors_have_no_edges(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [1.0, -INF]] * 2
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors)] + [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
    ]
    rows += [(22, [1.0, 2.0], 2), (23, [1.0, 2.0, 0.0], 1), (None, [1.0, 2.0], 1)]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e200, 2e200], 1),
        (32, [1e-200, 2e-200], 1),
    ]
    assert collect_sorted(
        NNDescent().groups(create_embeddings_df(spark, rows)), *COLUMNS
    ) == [
        *((i, 0, i, True) for i in [*range(12), 20, 21, 22, 23]),
        *((i, 2, 30, i == 30) for i in (30, 31, 32)),
    ]
