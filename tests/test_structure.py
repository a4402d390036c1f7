from collections import Counter

import numpy as np
import pytest

from starsift.operators import graph
from starsift.operators.graph import connected_components, find_k_core
from starsift.plans.structure_sql import PAIR_RESIDUALS
from tests.support import assert_same_rows, table

CELLS_SCHEMA = "user_id bigint, movie_id bigint, value double"


def expected_connected_components(rows: list[tuple]) -> list[tuple]:
    components = []
    while rows:
        movies, component_rows = {rows[0][1]}, []
        while True:
            users = {row[0] for row in rows if row[1] in movies}
            reachable_rows = [row for row in rows if row[0] in users]
            if len(reachable_rows) == len(component_rows):
                break
            component_rows, movies = reachable_rows, {row[1] for row in reachable_rows}
        components.append((min(movies), len(users), len(movies), len(component_rows)))
        rows = [row for row in rows if row[0] not in users]
    return components


def expected_k_core(rows: list[tuple], min_degree: int) -> list[tuple]:
    edges = {(("user_id", row[0]), ("movie_id", row[1])) for row in rows}
    while True:
        degrees = Counter(node for edge in edges for node in edge)
        remaining_edges = {
            edge for edge in edges if min(degrees[node] for node in edge) >= min_degree
        }
        if remaining_edges == edges:
            return [(*node, degree) for node, degree in degrees.items()]
        edges = remaining_edges


def compute_dense_spectrum(matrix: np.ndarray) -> list[tuple]:
    singular_values = np.linalg.svd(matrix, compute_uv=False)[:10]
    return list(
        zip(
            range(1, 11),
            singular_values,
            np.cumsum(singular_values**2) / np.sum(matrix**2),
        )
    )


def test_long_chain_forms_single_component(spark):
    chain_edges = [(i, i + offset, 3.0) for i in range(300) for offset in (0, 1)]
    disconnected_edges_with_shared_id = [(300, 999, 3.0), (300, 999, 3.0)]
    components_df = connected_components(
        table(spark, chain_edges + disconnected_edges_with_shared_id, "ratings")
    )
    assert_same_rows(components_df, [(0, 300, 301, 600), (999, 1, 1, 2)])


def test_k_core_prunes_until_convergence(spark):
    cycle_edges = [(user, movie, 3.0) for user in (0, 1) for movie in (0, 1)]
    chain_edges = [
        (i + 1, i + offset, 3.0) for i in range(1, 4) for offset in (0, 1)
    ] * 2
    core_df = find_k_core(
        table(spark, cycle_edges + chain_edges, "ratings"), min_degree=2
    )
    assert_same_rows(
        core_df,
        [(side, node, 2) for side in ("user_id", "movie_id") for node in (0, 1)],
    )
    assert find_k_core(table(spark, cycle_edges, "ratings"), min_degree=3).isEmpty()


def test_k_core_prunes_long_chain_in_few_iterations(spark, monkeypatch):
    cycle_edges = [(user, movie, 3.0) for user in (0, 1) for movie in (0, 1)]
    chain_edges = [(i + 1, i + offset, 3.0) for i in range(1, 500) for offset in (0, 1)]
    scanned_edge_counts = []
    original_degrees = graph._degrees

    def spy_degrees(edges_df, side):
        scanned_edge_counts.append(edges_df.count())
        return original_degrees(edges_df, side)

    monkeypatch.setattr(graph, "_degrees", spy_degrees)
    assert (
        find_k_core(
            table(spark, cycle_edges + chain_edges, "ratings"), min_degree=2
        ).count()
        == 4
    )
    assert scanned_edge_counts[::2] == [1002, 4]
