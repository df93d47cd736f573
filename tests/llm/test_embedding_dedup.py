import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starcast.llm import embedding_dedup
from starcast.llm.embedding_dedup import cluster_embeddings
from starcast.llm.lattice import NEIGHBOUR_STEPS, LatticeHash, nearest_lattice_points
from starcast.session import create_local_dataframe
from tests.llm.graphs import find_connected_components
from tests.support import collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def sample_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, sample a random unit vector with exactly the given cosine similarity."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * unit_vectors).sum(-1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (5000, 8))
    nearest = nearest_lattice_points(points)
    assert len({tuple(step) for step in NEIGHBOUR_STEPS}) == 240
    assert (np.square(NEIGHBOUR_STEPS).sum(axis=1) == 2).all()
    assert (nearest.sum(axis=1) % 2 == 0).all()
    assert (np.ptp(nearest % 1, axis=1) == 0).all()
    assert ((points - nearest) @ NEIGHBOUR_STEPS.T <= 1).all()


@pytest.mark.parametrize("vectors", [1000, 10**6, 10**8])
def test_hash_plan_maintains_recall_and_bounds_cell_size_at_any_scale(vectors):
    rng = np.random.default_rng(1)
    lattice = LatticeHash.plan(0.93, 0.99, vectors, cell_size=256)
    base_vectors = normalize_vectors(rng.normal(size=(3000, 64)))
    base_cells, neighbour_cells = (
        lattice.cells(unit_vectors, np.zeros(len(base_vectors), np.int64))
        for unit_vectors in (
            base_vectors,
            sample_vectors_at_cosine(base_vectors, 0.93, rng),
        )
    )
    assert (
        np.mean([not set(a).isdisjoint(b) for a, b in zip(base_cells, neighbour_cells)])
        >= 0.975
    )
    _, cell_sizes = np.unique(base_cells, return_counts=True)
    mean_collisions = (
        (cell_sizes * (cell_sizes - 1)).sum()
        / base_cells.size
        * vectors
        / len(base_vectors)
    )
    assert mean_collisions <= 4 * 256


def test_link_counts_and_clusters_match_brute_force(spark, either_plan):
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.normal(size=(200, 64)))
    neighbours = sample_vectors_at_cosine(
        base_vectors, rng.uniform(0.9, 0.96, (200, 1)), rng
    )
    tight_cluster = sample_vectors_at_cosine(
        np.tile(base_vectors[0], (250, 1)), rng.uniform(0.99, 1, (250, 1)), rng
    )
    loose_cluster = sample_vectors_at_cosine(
        np.tile(base_vectors[0], (100, 1)), rng.uniform(0.92, 0.99, (100, 1)), rng
    )
    vectors = np.vstack(
        [
            base_vectors,
            5 * neighbours,
            tight_cluster,
            loose_cluster,
            tight_cluster[:30],
            base_vectors[:5],
        ]
    ).astype(np.float32)
    vectors, labels = rng.permutation(vectors), rng.integers(0, 2, len(vectors))

    unit_vectors = normalize_vectors(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = find_connected_components(adjacency)
    expected = [
        (n, row.sum() - 1, component_ids[n], component_ids[n] == n)
        for n, row in enumerate(adjacency)
    ]
    embeddings_df = create_local_dataframe(
        spark, zip(range(len(unit_vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    assert (
        collect_sorted_rows(
            cluster_embeddings(embeddings_df, recall=1 - 1e-6, block_size=32)
        )
        == expected
    )


def test_shuffle_size_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    shuffle_counts = []
    original_in_tiles = embedding_dedup._in_tiles

    def spy_in_tiles(members_df):
        shuffle_counts.append((tiles_df := original_in_tiles(members_df)).count())
        return tiles_df

    monkeypatch.setattr(embedding_dedup, "_in_tiles", spy_in_tiles)
    rng = np.random.default_rng(4)
    base_vectors = normalize_vectors(rng.normal(size=(300, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            sample_vectors_at_cosine(np.tile(base_vectors[0], (6000, 1)), 0.995, rng),
        ]
    ).tolist()
    embeddings_df = create_local_dataframe(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors)], SCHEMA
    )
    clusters = (
        cluster_embeddings(embeddings_df)
        .filter("n_links > 0")
        .groupBy("component_id", "n_links")
    )
    assert collect_sorted_rows(clusters.count()) == [(0, 6000, 6001)]
    lattice = LatticeHash.plan(
        0.93, embedding_dedup.RECALL, len(vectors), cell_size=256
    )
    assert shuffle_counts[0] <= 1.1 * len(vectors) * lattice.tables * lattice.probes


def test_default_recall_holds_just_above_threshold(spark):
    rng = np.random.default_rng(3)
    base_vectors = normalize_vectors(rng.normal(size=(1000, 64)))
    cosines = np.repeat([0.9301, 0.9299], 500)[:, None]
    vectors = np.vstack(
        [base_vectors, sample_vectors_at_cosine(base_vectors, cosines, rng)]
    ).tolist()
    embeddings_df = create_local_dataframe(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors)], SCHEMA
    )
    link_counts = [
        row[1] for row in collect_sorted_rows(cluster_embeddings(embeddings_df))
    ]
    assert sum(link_counts[:500]) >= 0.99 * 500
    assert sum(link_counts[500:1000]) == 0


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 1)]
    expected_singletons = [
        (None, 0, None, True),
        *((row[0], 0, row[0], True) for row in rows),
    ]
    rows += [
        (None, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (31, [3e38, 1.0], 1),
    ]
    embeddings_df = create_local_dataframe(spark, rows, SCHEMA).withColumns(
        {"node": lit("x"), "kept": lit(0)}
    )
    expected_linked = [(30, 2, 30, True), (30, 2, 30, True), (31, 2, 30, False)]
    assert (
        collect_sorted_rows(cluster_embeddings(embeddings_df))
        == expected_singletons + expected_linked
    )
    assert cluster_embeddings(create_local_dataframe(spark, [], SCHEMA)).collect() == []
