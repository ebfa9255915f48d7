import numpy as np
import pytest

from corpusml.llm.embedding_duplicates import find_embedding_duplicates
from corpusml.llm.lattice import (
    NEIGHBOUR_STEPS,
    LatticeHash,
    find_nearest_faces,
    find_nearest_point,
)
from corpusml.operators.frames import create_small_dataframe
from tests.llm.helpers import find_connected_components, with_conflicting_columns


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "vec_id bigint, embedding array<double>")
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors: np.ndarray, cosine: float) -> np.ndarray:
    orthogonal = np.random.default_rng(2).normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - np.vecdot(orthogonal, vectors)[:, None] * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = find_nearest_point(points)
    assert NEIGHBOUR_STEPS.shape == (240, 8) and np.all(
        (NEIGHBOUR_STEPS**2).sum(axis=1) == 2
    )
    assert np.all(nearest.sum(axis=1) % 2 == 0) and np.all(
        nearest % 1 == nearest[:, :1] % 1
    )
    assert np.all((points - nearest) @ NEIGHBOUR_STEPS.T <= 1 + 1e-9)


@pytest.mark.parametrize("n_faces", [1, 3, 12])
def test_nearest_faces_match_brute_force(n_faces):
    points = np.random.default_rng(4).normal(0, 3, (2000, 3, 8))
    offsets = points - find_nearest_point(points)
    expected_faces = np.argsort(
        -(offsets @ NEIGHBOUR_STEPS.T).reshape(len(points), -1), axis=1
    ).T[:n_faces]
    for (block, step), face in zip(
        find_nearest_faces(offsets, n_faces), expected_faces, strict=True
    ):
        assert np.array_equal(block, face // 240) and np.array_equal(
            step, NEIGHBOUR_STEPS[face % 240]
        )


def test_single_hash_table_cells_match_full_computation():
    vectors = normalize_vectors(np.random.default_rng(5).normal(size=(500, 64)))
    lattice = LatticeHash()
    assert np.array_equal(
        lattice.cells(vectors[7:], 0.95, slice(5, 6)),
        lattice.cells(vectors, 0.95)[7:, 5:6],
    )


@pytest.mark.parametrize("n_dimensions", [16, 64, 768])
def test_recall_at_similarity_threshold(n_dimensions):
    vectors = normalize_vectors(
        np.random.default_rng(1).normal(size=(1000, n_dimensions))
    )
    left, right = (
        LatticeHash().cells(batch, 0.95)
        for batch in (vectors, rotate_vectors(vectors, 0.95))
    )
    assert ((left == right[..., :1]) | (right == left[..., :1])).any(
        axis=(1, 2)
    ).mean() > 0.99


@pytest.mark.parametrize("block_rows", [16, 512])
def test_degrees_and_components_match_brute_force(spark, many_partitions, block_rows):
    rng = np.random.default_rng(3)
    base_vectors = normalize_vectors(rng.normal(size=(200, 64)))
    cluster = base_vectors[0] + rng.normal(0, 0.026, (120, 64))
    near_threshold = [
        rotate_vectors(base_vectors[1:30], 0.9501),
        5 * rotate_vectors(base_vectors[30:60], 0.9499),
    ]
    vectors = np.concatenate(
        [base_vectors, cluster, *near_threshold, cluster[:5], cluster[:2]]
    )
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ) & ~np.eye(len(vectors), dtype=bool)
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = find_embedding_duplicates(
        df, lattice=LatticeHash(n_tables=48), block_rows=block_rows
    )
    assert sorted(result_df.collect()) == [
        (i, adjacency[i].sum(), root, i == root) for i, root in roots.items()
    ]


def test_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    duplicates = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1e-300, 2e-300]),
        (None, [1.0, 2.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *duplicates,
        (23, [1.0, 2.0, 0.0]),
        (24, [-1.0, -2.0]),
    ]
    assert sorted(
        find_embedding_duplicates(create_embeddings_df(spark, rows)).collect()
    ) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *((vec_id, 2, 20, vec_id == 20) for vec_id in (20, 21, 22)),
        *((vec_id, 0, vec_id, True) for vec_id in (23, 24)),
    ]


def test_deduplicates_ids_preferring_valid_vectors(spark):
    rows = [
        (1, None),
        (1, [1.0, 2.0]),
        (1, [1.0, 2.01]),
        (2, [1.0, 2.0]),
        (3, [1.0, 2.01]),
        (4, [0.0]),
        (4, None),
    ]
    result_df = find_embedding_duplicates(create_embeddings_df(spark, rows))
    assert sorted(result_df.collect()) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (4, 0, 4, True),
    ]


def test_empty_table(spark):
    assert find_embedding_duplicates(create_embeddings_df(spark, [])).count() == 0
