import numpy as np
import pytest

from newsvane.llm import queries
from newsvane.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    find_candidate_pairs,
    quantise,
)
from tests.builders import collect_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    find_connected_components,
    read_table_rows,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_cosine_similarities(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors @ vectors.T / np.outer(norms, norms)


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    adjacency = (
        compute_cosine_similarities(np.array([vector for _, vector in rows])) >= 0.9
    )
    components = find_connected_components(len(rows), np.argwhere(adjacency).tolist())
    component_ids = [
        min(rows[member][0] for member in component) for component in components
    ]
    return [
        (row[0], int(neighbours.sum()) - 1, component_id, row[0] == component_id)
        for row, neighbours, component_id in zip(rows, adjacency, component_ids)
    ]


def make_clusters_near_threshold(dim: int) -> np.ndarray:
    rng = np.random.default_rng(dim)
    centroids = np.repeat(rng.normal(size=(61, dim)), [200, *[5] * 60], axis=0)
    return centroids + rng.normal(scale=0.34, size=centroids.shape)


@pytest.mark.parametrize("width", [3, 64, 1500])
def test_candidate_pairs_have_full_recall_and_tight_similarity_bound(width):
    vectors = make_clusters_near_threshold(width)
    tile = quantise(vectors)
    similarities = np.triu(compute_cosine_similarities(vectors), 1)
    is_candidate = np.zeros_like(similarities, bool)
    for left_indices, right_indices in find_candidate_pairs(tile, tile, 0.9):
        is_candidate[left_indices, right_indices] = True
    assert (similarities >= 0.9).sum() > 100
    assert is_candidate[similarities >= 0.9].all()
    assert similarities[is_candidate].min() > 0.86


@pytest.mark.parametrize("tile_rows", [4096, 250, 90])
def test_matches_brute_force_for_any_tile_size(frame, as_if_large, tile_rows):
    vectors = make_clusters_near_threshold(32)
    rows = list(
        enumerate(
            np.concatenate([vectors, vectors[[0] * 250], vectors[300:320]]).tolist()
        )
    )
    result = find_near_duplicate_vectors(
        frame(VECTORS_SCHEMA, rows), max_tile_values=32 * tile_rows
    )
    assert_same_rows(collect_rows(result), brute_force_dedup(rows))


@pytest.mark.parametrize("max_tile_values", [1000, 1])
def test_handles_edge_case_rows(frame, max_tile_values):
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, nan],
        [infinity, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1.0, 0.0]),
        (10, [1.0, -0.0]),
        (11, [1e300, 1e299]),
        (12, [1e-300, 0.0]),
    ]
    rows += [
        (None, [2.0, 0.1]),
        (13, [1.0, 0.0, 0.0]),
        (14, [-1.0, 0.0]),
        (None, [0.0, 1.0]),
    ]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 13, 14]
    ]
    expected += [(vec_id, 4, 10, vec_id == 10) for vec_id in (10, 10, 11, 12, None)] + [
        (None, 0, None, False)
    ]
    result = find_near_duplicate_vectors(
        with_conflicting_columns(frame(VECTORS_SCHEMA, rows)),
        max_tile_values=max_tile_values,
    )
    assert_same_rows(collect_rows(result), expected)


def test_cosine_threshold_is_inclusive(frame):
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0]),
        (2, [9.0, 3.0, 3.0, 1.0]),
        (3, [9.0, -3.0, -3.0, -1.000001]),
    ]
    result = collect_rows(
        find_near_duplicate_vectors(frame(VECTORS_SCHEMA, rows)),
        "vec_id",
        "component_id",
    )
    assert_same_rows(result, [(1, 1), (2, 1), (3, 3)])


def test_empty_table(frame):
    assert find_near_duplicate_vectors(frame(VECTORS_SCHEMA, [])).collect() == []


def test_embedding_groups_query(spark, sample_dir):
    result = queries.embedding_groups(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert_same_rows(
        collect_rows(result),
        brute_force_dedup(
            read_table_rows(sample_dir, "embeddings", "vec_id", "embedding")
        ),
    )
