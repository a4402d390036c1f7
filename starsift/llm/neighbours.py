"""Approximate nearest-neighbour search by inner product, using shifted Hilbert curves.

Vectors and queries are range-partitioned and ranked along every curve. Each query is scored against
the blocks of vectors in a window around its position, and the top results of all curves are merged.

The required window size depends on the data: it is small for clustered vectors and a large fraction
of the curve for unstructured ones. It is therefore calibrated on a few probe queries, whose exact
neighbours are found by brute force.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    dense_rank,
    desc,
    expr,
    lit,
    percentile,
    pmod,
    xxhash64,
)

from starsift.llm.arrays import run_offsets, expand_ranges
from starsift.llm.corpus import write_scratch_table
from starsift.llm.hilbert import Curves
from starsift.operators.joins import lookup_join
from starsift.operators.ranking import add_cumulative_position
from starsift.session import register_pickle_by_value

register_pickle_by_value(__name__)

_PAIRS = "query_id bigint, vec_id bigint, score double"
_MIN_BLOCK = 64
_SCORES_AT_ONCE = 1 << 20
_PRODUCTS_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the nearest-neighbour search.

    The curves are fitted on at most `sample_size` vectors and then used to index all vectors.
    Windows are sized to reach the target `recall` on a sample of at most `probes` queries. A task
    holds about `max_block` vectors and as many queries at a time.
    """

    curves: int = 8
    recall: float = 0.95
    sample_size: int = 2048
    probes: int = 256
    max_block: int = 4096
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the top `k` inner products found per query.

    Both inputs have ``vec_id`` and ``embedding``, and a query never matches its own id. Scores are
    computed in double precision from the vectors as given, and ties are broken by the smaller id. A
    query with fewer than `k` candidates returns all of them.

    Rows with a null id are ignored, as are vectors that are null, are all zeros, or contain a null
    or non-finite value. Shorter vectors are zero-padded. For duplicate ids, the lexicographically
    greatest vector is used.
    """
    if min(k, search.curves, search.probes) < 1 or not 0 < search.recall <= 1:
        raise ValueError(f"not a usable search for {k} neighbours: {search}")
    points = write_scratch_table(
        _select_valid_vectors(vectors, is_query=False).union(
            _select_valid_vectors(queries, is_query=True)
        )
    )
    n_queries, max_norm, width = points.selectExpr(
        "count_if(is_query)", "max(if(is_query, NULL, norm))", "max(size(vector))"
    ).first()
    if not n_queries or max_norm is None:
        return _merge_top_k(vectors.sparkSession.createDataFrame([], _PAIRS), k)

    sample = _to_matrix(
        _sample_points(points.filter("NOT is_query"), search.sample_size), width
    )
    places = _compute_curve_positions(
        points, Curves.fit(sample, max_norm, search.curves, search.seed), width
    )
    window_radius = needed_reach(points, places, k, width, search)
    return _merge_top_k(
        _search_windows(points, places, window_radius, k, width, search.max_block), k
    )


def _select_valid_vectors(rows: DataFrame, is_query: bool) -> DataFrame:
    norm = expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")
    return (
        rows.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
        .filter(col("id").isNotNull() & (norm > 0) & (norm < math.inf))
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .select("id", lit(is_query).alias("is_query"), "vector", norm.alias("norm"))
    )


def _sample_points(points: DataFrame, count: int) -> pa.Table:
    return points.select("id", "vector").orderBy(xxhash64("id")).limit(count).toArrow()


def _compute_curve_positions(
    points: DataFrame, curves: Curves, width: int
) -> DataFrame:
    """Return a scratch table of each point's ``place`` (count of preceding vectors) per ``curve``."""

    def compute_curve_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_query = batch["is_query"].to_numpy(zero_copy_only=False)
            for curve, keys in enumerate(
                curves.keys(_to_matrix(batch, width), is_query)
            ):
                curve_ids = np.full(len(batch), curve, np.int32)
                yield pa.record_batch(
                    {
                        "id": batch["id"],
                        "is_query": is_query,
                        "curve": curve_ids,
                        "key": keys,
                    }
                )

    keyed = points.mapInArrow(
        compute_curve_keys, "id bigint, is_query boolean, curve int, key bigint"
    )
    weighted = keyed.withColumn("weight", expr("int(NOT is_query)"))
    positioned = add_cumulative_position(
        weighted, ["curve"], ["key", "weight", "id"], weight="weight"
    )
    return write_scratch_table(
        positioned.select("id", "is_query", "curve", col("before").alias("place"))
    )


def needed_reach(
    points: DataFrame, places: DataFrame, k: int, width: int, search: SearchConfig
) -> int:
    """Return the window radius, in curve positions, at which the probes reach the target recall."""
    probes = _sample_points(points.filter("is_query"), search.probes)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_pairs(probes, batch, k, width).to_batches()

    ground_truth = _merge_top_k(
        points.filter("NOT is_query").mapInArrow(search_brute_force, _PAIRS), k
    )
    query_positions = places.filter("is_query").selectExpr(
        "id AS query_id", "curve", "place AS origin"
    )
    vector_positions = places.filter("NOT is_query").selectExpr(
        "id AS vec_id", "curve", "place"
    )
    distances = (
        vector_positions.join(
            broadcast(query_positions.join(broadcast(ground_truth), "query_id")),
            ["vec_id", "curve"],
        )
        .groupBy("query_id", "vec_id")
        .agg(expr("min(abs(place - origin)) AS distance"))
    )
    window_radius = distances.agg(percentile("distance", search.recall)).first()[0]
    return max(math.ceil(window_radius or 0), k + 1)


def _search_windows(
    points: DataFrame,
    places: DataFrame,
    window_radius: int,
    k: int,
    width: int,
    max_block: int,
) -> DataFrame:
    """Return each query's top `k` pairs from every block that its windows overlap.

    To limit skew, a block with many queries is replicated and its queries are split across replicas.
    """
    block_size = min(max(window_radius // 2, _MIN_BLOCK), max_block)
    first_block = f"greatest(place - {window_radius}, 0) DIV {block_size}"
    last_block = f"(place + {window_radius}) DIV {block_size}"
    blocks_expr = f"explode(sequence({first_block}, {last_block}))"

    def explode_query_blocks(queries: DataFrame) -> DataFrame:
        return queries.filter("is_query").withColumn("block", expr(blocks_expr))

    block_keys = ["curve", "block"]
    replica_counts = write_scratch_table(
        explode_query_blocks(places)
        .groupBy(block_keys)
        .agg(ceil(F.count("*") / max_block).alias("n"))
    )

    def with_vectors(is_query: bool) -> DataFrame:
        condition = col("is_query") == is_query
        return places.filter(condition).join(
            points.filter(condition).select("id", "vector"), "id"
        )

    salted_queries = lookup_join(
        explode_query_blocks(with_vectors(True)), replica_counts, block_keys, "inner"
    ).select(*block_keys, pmod(xxhash64("id"), "n").alias("copy"), "id", "vector")
    indexed_vectors = with_vectors(False).withColumn(
        "block", expr(f"place DIV {block_size}")
    )
    replicated_vectors = lookup_join(
        indexed_vectors, replica_counts, block_keys, "inner"
    ).select(*block_keys, expr("explode(sequence(0L, n - 1)) AS copy"), "id", "vector")
    return (
        salted_queries.groupBy(*block_keys, "copy")
        .cogroup(
            replicated_vectors.toDF(*replicated_vectors.columns).groupBy(
                *block_keys, "copy"
            )
        )
        .applyInArrow(
            lambda queries, vectors: _top_k_pairs(queries, vectors, k, width), _PAIRS
        )
    )


def _merge_top_k(pairs: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` distinct pairs.

    A pair found on several curves has the same score each time, so its duplicates share a dense rank.
    """
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = pairs.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k).distinct()


def _to_matrix(rows: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    vectors = pa.table(rows)["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), width))
    has_value = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix


def _top_k_pairs(queries: pa.Table, vectors: pa.Table, k: int, width: int) -> pa.Table:
    """Return the `k` highest-scoring vectors for each query.

    Rounding in a matrix product varies between blocks, so it is only used to shortlist candidates.
    These are reranked using a fixed summation order, which gives equal vectors equal scores.
    """
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(queries) and len(vectors):
        vec_ids = vectors["id"].to_numpy()
        candidates = _to_matrix(vectors, width)
        tolerance = (
            4 * width * np.finfo(float).eps * np.linalg.norm(candidates, axis=1).max()
        )
        for batch in queries.to_batches(max(1, _SCORES_AT_ONCE // len(vec_ids))):
            query_ids = batch["id"].to_numpy()
            query_matrix = _to_matrix(batch, width)
            approx_scores = query_matrix @ candidates.T
            is_not_self = query_ids[:, None] != vec_ids
            kth = max(len(vec_ids) - k - 1, 0)
            threshold = np.partition(approx_scores, kth)[
                :, kth
            ] - tolerance * np.linalg.norm(query_matrix, axis=1)
            rows, columns = np.nonzero(
                (approx_scores >= threshold[:, None]) & is_not_self
            )
            scores = _inner_products(query_matrix, rows, candidates, columns)
            query_offsets = run_offsets(rows)
            order = np.lexsort((vec_ids[columns], -scores, rows))
            top_k = order[
                expand_ranges(query_offsets[:-1], np.minimum(np.diff(query_offsets), k))
            ]
            results.append(
                (query_ids[rows[top_k]], vec_ids[columns[top_k]], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _inner_products(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    scores = np.empty(len(left_indices))
    chunk_size = max(1, _PRODUCTS_AT_ONCE // left.shape[1])
    for start in range(0, len(left_indices), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = np.cumsum(
            left[left_indices[chunk]] * right[right_indices[chunk]], axis=1
        )[:, -1]
    return scores
