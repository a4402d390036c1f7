import math
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from starsift.llm import neighbours, queries
from starsift.llm.hilbert import hilbert_keys
from starsift.llm.neighbours import SearchConfig, nearest_neighbours
from tests.llm.support import documents
from tests.support import assert_same_rows, table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def recall(neighbours_df, matrix: np.ndarray, query_stride: int, k: int) -> float:
    """Validate ranks and scores, and return recall@k against brute force. IDs are matrix row indices."""
    rows, hits = sorted(neighbours_df.collect()), 0
    assert [row[:2] for row in rows] == list(
        product(range(0, len(matrix), query_stride), range(1, k + 1))
    )
    for start in range(0, len(rows), k):
        top_k = rows[start : start + k]
        scores = matrix @ matrix[top_k[0].query_id]
        scores[top_k[0].query_id] = -math.inf
        assert [row.score for row in top_k] == pytest.approx(
            scores[[row.vec_id for row in top_k]]
        )
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        hits += len(
            {row.vec_id for row in top_k} & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / len(rows)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_query_recall_on_provided_embeddings(spark, small_dir):
    embeddings = pq.read_table(f"{small_dir}/embeddings.parquet").sort_by("vec_id")
    matrix = np.array(embeddings["embedding"].to_pylist())
    assert recall(queries.embedding_neighbours(spark, small_dir), matrix, 20, 20) >= 0.9


def test_clustered_vectors_use_small_search_windows(spark, monkeypatch):
    rng = np.random.default_rng(6)
    centroids = rng.normal(size=(300, 48))
    matrix = centroids[rng.integers(0, 300, 12_000)] + 0.15 * rng.normal(
        size=(12_000, 48)
    )
    matrix *= rng.uniform(0.95, 1.05, (12_000, 1)) / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )
    search_radii = []
    original_needed_reach = neighbours.needed_reach

    def spy_needed_reach(*args):
        search_radii.append(original_needed_reach(*args))
        return search_radii[-1]

    monkeypatch.setattr(neighbours, "needed_reach", spy_needed_reach)
    vectors_df = table(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 10, SearchConfig(probes=100)
    )
    assert recall(neighbours_df, matrix, 20, 10) >= 0.9
    assert search_radii[0] < 0.01 * len(matrix)


def test_duplicate_vectors_break_ties_by_smallest_id(spark, no_broadcast):
    matrix = np.random.default_rng(7).integers(-9, 10, (600, 6)) / 16
    matrix[::3] = 1
    vectors_df = table(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 3 = 0"), 4, SearchConfig(max_block=32)
    )
    assert recall(neighbours_df, matrix, 3, 4) == 1


def test_handles_invalid_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [3.0]),
        (3, [3.0, 5.0]),
        (4, [-1.0, 2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    vectors_df = documents(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 5), (None, [9.0, 9.0])],
        VECTORS_SCHEMA,
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id > 4")
    )
    assert_same_rows(neighbours_df, [(1, 1, 2, 3.0), (1, 2, 3, 3.0), (1, 3, 4, -1.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    neighbours_df = nearest_neighbours(vectors_df, vectors_df)
    assert neighbours_df.collect() == []
    assert [dtype for _, dtype in neighbours_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
