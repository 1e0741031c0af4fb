"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    sort_rows,
    reference_connected_components,
    with_conflicting_columns,
)
from tillstar.llm.embedding_dedup import Hyperplanes, find_near_duplicate_vectors

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "label": pa.int32(), "embedding": pa.list_(pa.float64())}
)


def create_embeddings_df(spark, rows: list[tuple]):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(3)


def reference_embedding_dedup(rows: list[tuple]) -> list[tuple]:
    ids, labels, matrix = map(np.array, zip(*rows))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    components = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (n, degree, components[n], components[n] == n)
        for n, degree in zip(ids.tolist(), adjacency.sum(1).tolist())
    ]


@pytest.mark.parametrize("vectors_per_block", [512, 12])
def test_links_and_components_match_brute_force(spark, vectors_per_block):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((30, 24))
    dense_cluster = centroids[0] + 0.02 * rng.standard_normal((120, 24))
    near_threshold = centroids[np.arange(240) % 6] + 0.27 * rng.standard_normal(
        (240, 24)
    )
    arc = [
        np.cos(angle) * centroids[8] + np.sin(angle) * centroids[9]
        for angle in np.arange(0, 4, 0.2)
    ]
    matrix = np.vstack(
        [centroids, dense_cluster, dense_cluster[:5], near_threshold, arc]
    )
    ids = rng.permutation(len(matrix)).tolist()
    rows = [
        (n, int(i % 11 == 0), vector)
        for i, (n, vector) in enumerate(zip(ids, matrix.tolist()))
    ]
    result_df = find_near_duplicate_vectors(
        create_embeddings_df(spark, rows), 0.93, 1e-6, vectors_per_block
    )
    assert sort_rows(result_df) == sort_rows(reference_embedding_dedup(rows))


def test_invalid_and_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    isolated_rows = [
        (10 + i, 1, vector) for i, vector in enumerate(invalid_vectors * 2)
    ]
    isolated_rows += [
        (30, None, [1.0, 1.0]),
        (31, None, [1.0, 1.0]),
        (32, 1, [1.0, 1.0, 0.0]),
        (33, 2, [1.0, 1.0]),
    ]
    linked_rows = [
        (3, 1, [1.0, 1.0]),
        (2, 1, [1e300, 1e300]),
        (1, 1, [1e-300, 1e-300]),
        (3, 1, [1.0, 1.0]),
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(
            create_embeddings_df(
                spark, [*isolated_rows, *linked_rows, (None, 1, [1.0, 1.0])]
            )
        )
    )
    expected = [(n, 0, n, True) for n, *_ in isolated_rows] + [
        (n, 2, 1, n == 1) for n, *_ in linked_rows
    ]
    assert sort_rows(result_df) == sort_rows([*expected, (None, 0, None, True)])


@pytest.mark.parametrize("size", [100, 10**9])
def test_lsh_recall_at_threshold_across_dataset_sizes(size):
    rng = np.random.default_rng(2)
    bases, _ = np.linalg.qr(rng.standard_normal((2000, 32, 2)))
    planes = Hyperplanes.suited_to(size, 0.93, 0.01)
    left_keys = planes.keys(bases[:, :, 0])
    right_keys = planes.keys(bases @ [0.93, math.sqrt(1 - 0.93**2)])
    assert (left_keys == right_keys).any(axis=1).mean() >= 0.98


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(create_embeddings_df(spark, [])).collect() == []
