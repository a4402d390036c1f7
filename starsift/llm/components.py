"""Connected components of a graph whose nodes are 64-bit integers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from starsift.llm.corpus import write_scratch_table
from starsift.operators.joins import HotKeyDetector, lookup_join
from starsift.session import register_pickle_by_value
from starsift.storage.scratch import release, row_count

register_pickle_by_value(__name__)

EDGE_SCHEMA = "low bigint, high bigint"
# Contraction stops once the graph has at most this many edges (16 MB).
MAX_LOCAL_EDGES = 1_000_000


def union_find(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Vectorized union-find: add the edges and return the smallest connected index for each node."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def connected_components(
    edges: DataFrame, final_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return a scratch table mapping each ``node`` to its ``component``, the smallest reachable ID.

    `edges` must match `EDGE_SCHEMA`. Uses randomised contraction (Bogeholz, Brand and Todor 2020):
    each node merges into its lowest-hash neighbour, which removes a constant fraction of the nodes
    regardless of graph topology. This repeats until at most `final_edges` edges remain, which are
    then processed in a single task.
    """
    return _find_components_recursive(edges, final_edges, level=0)


def _find_components_recursive(
    edges: DataFrame, final_edges: int, level: int
) -> DataFrame:
    if row_count(edges) <= final_edges:
        return write_scratch_table(
            edges.coalesce(1).mapInArrow(
                _find_local_components, "node bigint, component bigint"
            )
        )

    def priority(node_col: str):
        return struct(
            xxhash64(node_col, lit(level)).alias("hash"), col(node_col).alias("parent")
        )

    candidates = edges.select(
        explode(array("low", "high")).alias("node"),
        least(priority("low"), priority("high")).alias("option"),
    )
    parents = write_scratch_table(
        candidates.groupBy("node").agg(F.min("option")["parent"].alias("parent"))
    )
    contracted = write_scratch_table(_contract_edges(edges, parents))
    parent_components = _find_components_recursive(contracted, final_edges, level + 1)
    node_roots = write_scratch_table(
        lookup_join(parents, parent_components.toDF("parent", "root"), "parent").select(
            "node", coalesce("root", "parent").alias("root")
        )
    )
    component_ids = node_roots.groupBy("root").agg(F.min("node").alias("component"))
    labels = write_scratch_table(
        lookup_join(node_roots, component_ids, "root").drop("root")
    )
    release(parents, contracted, parent_components, node_roots)
    return labels


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    hot_key_detector = HotKeyDetector(edges)
    for node_col, parent_col in (("low", "one"), ("high", "other")):
        edges = lookup_join(
            edges, parents.toDF(node_col, parent_col), node_col, hot=hot_key_detector
        )
    parent_edges = edges.selectExpr(
        "least(one, other) AS low", "greatest(one, other) AS high"
    )
    return parent_edges.filter("low < high").distinct()


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["low"].to_numpy(), batch["high"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        labels = union_find(np.arange(len(nodes)), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})
