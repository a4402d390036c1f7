"""Algorithms on the bipartite graph in which each rating is an edge between a user and a movie."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, min_by, xxhash64

from starsift.functions.statistics import sums
from starsift.operators.joins import HotKeyDetector, lookup_join
from starsift.operators.stacking import union_with_label
from starsift.session import (
    register_pickle_by_value,
    get_shuffle_partitions,
    temporary_defaults,
)
from starsift.storage.scratch import materialize, release

register_pickle_by_value(__name__)

_SIDES = ("user_id", "movie_id")
_SIZES = ("n_users", "n_movies", "n_ratings")
_EDGE_BYTES_PER_TASK = "16m"


def connected_components(ratings: DataFrame) -> DataFrame:
    """Return each connected component's size, with its smallest movie id as ``component_id``.

    Uses randomised contraction (Bogeholz, Brand and Todor 2020). Every node merges into its
    lowest-hash neighbour, which removes a constant fraction of the nodes regardless of topology.
    The iteration count is therefore logarithmic even for very long paths, and each iteration
    processes less data than the last. Totals are aggregated as nodes merge, so labels never need
    to be propagated back.
    """
    # Edges grow to about 10x their stored size when sorted and hashed, so keep partitions small.
    spark = ratings.sparkSession
    n_partitions = max(
        HotKeyDetector(ratings).partitions(), get_shuffle_partitions(spark)
    )
    partition_conf = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _EDGE_BYTES_PER_TASK,
        "spark.sql.files.maxPartitionBytes": _EDGE_BYTES_PER_TASK,
    }
    with temporary_defaults(spark, partition_conf):
        return (
            _contract_until_converged(ratings)
            .groupBy("node")
            .agg(*_build_component_aggregates())
            .drop("node")
        )


def _contract_until_converged(ratings: DataFrame) -> DataFrame:
    nodes, edges = _merge_users_into_movies(ratings)
    prev_materialized = edges
    for iteration in count(1):
        if edges.isEmpty():
            break
        merge_targets = materialize(_choose_merge_targets(nodes, edges, iteration))
        contracted_edges = materialize(
            _contract_edges(edges, merge_targets.select("node", "target"))
        )
        release(edges, prev_materialized)
        nodes = merge_targets.drop("node").withColumnRenamed("target", "node")
        edges = contracted_edges
        prev_materialized = merge_targets
    return nodes


def _build_component_aggregates() -> list[Column]:
    return [F.min("component_id").alias("component_id"), *sums(*_SIZES)]


def _build_undirected_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    edges = df.select(
        least(src_col, dst_col).alias("low"), greatest(src_col, dst_col).alias("high")
    )
    return edges.filter("low < high").distinct()


def _merge_users_into_movies(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge each user into one of their movies and return the movie-only nodes and edges."""
    target_movie = min_by("movie_id", xxhash64("movie_id")).alias("node")
    users = materialize(ratings.groupBy("user_id").agg(target_movie))
    edges = _build_undirected_edges(
        lookup_join(ratings.select(*_SIDES), users, "user_id", "inner"),
        "movie_id",
        "node",
    )
    movies = ratings.groupBy(col("movie_id").alias("node")).agg(
        F.min("movie_id").alias("component_id"),
        lit(1).alias("n_movies"),
        F.count("*").alias("n_ratings"),
    )
    user_counts = users.groupBy("node").agg(F.count("*").alias("n_users"))
    return movies.unionByName(user_counts, allowMissingColumns=True), materialize(edges)


def _choose_merge_targets(
    nodes: DataFrame, edges: DataFrame, iteration: int
) -> DataFrame:
    """Return one row per node, with its totals and the ``target`` node that it merges into."""
    adjacency = edges.toDF("node", "option").unionByName(edges.toDF("option", "node"))
    candidates = nodes.withColumn("option", col("node")).unionByName(
        adjacency, allowMissingColumns=True
    )
    target = min_by("option", xxhash64("option", lit(iteration))).alias("target")
    return candidates.groupBy("node").agg(target, *_build_component_aggregates())


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    hot_keys = HotKeyDetector(edges)
    for endpoint in ("low", "high"):
        edges = lookup_join(
            edges,
            targets.toDF(endpoint, f"new_{endpoint}"),
            endpoint,
            "inner",
            hot=hot_keys,
        )
    return _build_undirected_edges(edges, "new_low", "new_high")


def find_k_core(
    ratings: DataFrame, min_degree: int = 10, chunk_size: int = 500_000
) -> DataFrame:
    """Find the k-core: the largest subgraph in which every node has degree at least `min_degree`.

    Returns its nodes as ``dimension, entity_id, degree``. Each iteration joins node degrees onto
    the remaining edges. Every task then peels low-degree nodes locally, about `chunk_size` edges
    at a time, until no more can be removed. The remaining edges go to the next iteration.
    """

    def peel_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches, chunk_size):
            yield from _peel_low_degree_nodes(chunk, min_degree).to_batches()

    pairs = materialize(ratings.select(*_SIDES).distinct())
    while True:
        nodes = materialize(
            union_with_label(
                "dimension", {side: _degrees(pairs, side) for side in _SIDES}
            )
        )
        if nodes.filter(col("degree") < min_degree).isEmpty():
            release(pairs)
            return nodes
        with_degrees = pairs
        for side in _SIDES:
            counts = (
                nodes.filter(col("dimension") == side).drop("dimension").toDF(side, "n")
            )
            degrees = counts.toDF(side, f"{side}_degree")
            hot_keys = HotKeyDetector(pairs, {side: counts})
            with_degrees = lookup_join(with_degrees, degrees, side, hot=hot_keys)
        remaining_pairs = materialize(
            with_degrees.mapInArrow(peel_partition, pairs.schema)
        )
        release(pairs, nodes)
        pairs = remaining_pairs


def _chunk_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= size:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _degrees(pairs: DataFrame, side: str) -> DataFrame:
    return pairs.groupBy(col(side).alias("entity_id")).agg(F.count("*").alias("degree"))


def _peel_low_degree_nodes(pairs: pa.Table, min_degree: int) -> pa.Table:
    """Repeatedly remove the edges of nodes whose degree is below `min_degree` within one chunk.

    A node's global degree minus its locally removed edges is an upper bound on its true degree,
    so no node of the k-core is ever removed.
    """
    endpoints = []
    degrees = []
    incident_edges = []
    n_nodes = 0
    for side in _SIDES:
        _, first_indices, node_indices = np.unique(
            pairs[side].to_numpy(), return_index=True, return_inverse=True
        )
        endpoints.append(n_nodes + node_indices)
        degrees.append(pairs[f"{side}_degree"].to_numpy()[first_indices])
        incident_edges.append(np.argsort(node_indices))
        n_nodes += len(first_indices)
    endpoints = np.stack(endpoints)
    degrees = np.concatenate(degrees)
    incident_edges = np.concatenate(incident_edges)
    local_degrees = np.bincount(endpoints.ravel())
    offsets = local_degrees.cumsum() - local_degrees
    is_active = np.ones(len(pairs), bool)
    frontier = np.flatnonzero(degrees < min_degree)
    while len(frontier):
        edge_counts = local_degrees[frontier]
        shifts = np.repeat(
            offsets[frontier] - edge_counts.cumsum() + edge_counts, edge_counts
        )
        removed_edges = incident_edges[shifts + np.arange(len(shifts))]
        removed_edges = np.unique(removed_edges[is_active[removed_edges]])
        is_active[removed_edges] = False
        affected_nodes, decrements = np.unique(
            endpoints[:, removed_edges], return_counts=True
        )
        had_min_degree = degrees[affected_nodes] >= min_degree
        degrees[affected_nodes] -= decrements
        frontier = affected_nodes[
            had_min_degree & (degrees[affected_nodes] < min_degree)
        ]
    return pairs.select(_SIDES).filter(is_active)
