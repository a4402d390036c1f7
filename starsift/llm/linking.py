"""Find connected components under a pairwise test within groups, without enumerating all pairs.

Members already known to be connected are not compared. A large cluster of near-duplicates therefore
takes linear work, and only the *unmatched* members, those outside their group's largest component,
are compared with the whole group. Groups with many unmatched members are first split by blocking
keys. Nothing is capped: every pair in a group is tested, transitively connected or ruled out.

`cluster_within_groups` partitions groups into bounded tiles, and `link_buckets` runs within a tile.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from starsift.llm.arrays import run_offsets, rebatch_by_group
from starsift.llm.components import (
    EDGE_SCHEMA,
    MAX_LOCAL_EDGES,
    connected_components,
    union_find,
)
from starsift.llm.corpus import write_scratch_table
from starsift.operators.joins import lookup_join
from starsift.session import register_pickle_by_value
from starsift.storage.scratch import release, row_count, totals

register_pickle_by_value(__name__)

# Takes the rows of one or more tiles and their current labels, and returns the labels after linking.
Linker = Callable[[pa.Table, np.ndarray], np.ndarray]
# Takes members, each assigned to a ``block`` out of its group's ``blocks``, and returns a scratch
# table of ``node, token, rest, partner``. Nodes can only be linked if they share a token. Each node
# is first compared with the ``partner`` of its token with the largest ``rest``.
BlockingKeyFinder = Callable[[DataFrame], DataFrame]

_PAIRS_AT_ONCE = 1 << 16
# In a multi-block group, one in this many members is replicated to a second block.
_BRIDGE_EVERY = 4


@dataclass(frozen=True)
class TilingConfig:
    """Settings for partitioning the work across tasks. They don't affect the results.

    A tile holds one block in the first pass and two later, which bounds its pair count and size.
    """

    first_block_members: int = 64
    block_bytes: int = 4 << 20
    final_edges: int = MAX_LOCAL_EDGES
    block_members: int = 256


def cluster_within_groups(
    members: DataFrame,
    link: Linker,
    subgroup_keys: Sequence[Column],
    tiling: TilingConfig,
    find_blocking_keys: BlockingKeyFinder | None = None,
) -> DataFrame:
    """Return a scratch table of ``node, component`` for the nodes that `link` connects to another.

    `members` must have ``node``, ``group``, ``bytes`` and any columns that `link` reads. The first
    pass links members within random blocks of each group. The last pass compares the unmatched
    members of each multi-block group, those outside its largest component, with all its members.
    In between, `find_blocking_keys` is used to split groups with more than one block of unmatched
    members. If `subgroup_keys` are given, linkable members must agree on at least one of them.
    """
    n_blocks = _num_blocks(
        count("*"), F.sum("bytes"), tiling.first_block_members, tiling
    )
    large_groups = write_scratch_table(
        members.groupBy("group").agg(n_blocks.alias("blocks")).filter("blocks > 1")
    )
    tracker = _ComponentTracker(
        _build_initial_tiles(lookup_join(members, large_groups, "group")), link, tiling
    )
    if row_count(large_groups):
        pending = write_scratch_table(
            tracker.label(lookup_join(members, large_groups, "group", "left_semi"))
        )
        if find_blocking_keys:
            pending = _split_oversized_groups(
                pending, tracker, find_blocking_keys, tiling
            )
        if (
            tiles := _build_unmatched_tiles(pending, subgroup_keys, tiling)
        ) is not None:
            tracker.extend(tiles)
        release(pending)
    release(large_groups)
    return tracker.labels


class _ComponentTracker:
    """Maintains the connected component `labels` for all tiles linked so far."""

    def __init__(self, tiles: DataFrame, link: Linker, tiling: TilingConfig):
        self._link = link
        self._final_edges = tiling.final_edges
        edges = link_tiles(tiles, link)
        self.labels = connected_components(edges, tiling.final_edges)
        release(edges)

    def extend(self, tiles: DataFrame) -> None:
        edges = link_tiles(tiles, self._link)
        if row_count(edges):
            previous_labels = self.labels
            existing_edges = previous_labels.selectExpr(
                "component AS low", "node AS high"
            )
            self.labels = connected_components(
                existing_edges.union(edges), self._final_edges
            )
            release(previous_labels)
        release(edges)

    def label(self, rows: DataFrame) -> DataFrame:
        """Add the current ``component`` of each ``node``, defaulting to the node itself."""
        labelled = rows.drop("component").join(self.labels, "node", "left")
        return labelled.withColumn("component", coalesce("component", "node"))


def _split_oversized_groups(
    members: DataFrame,
    tracker: _ComponentTracker,
    find_blocking_keys: BlockingKeyFinder,
    tiling: TilingConfig,
) -> DataFrame:
    """Replace the `members` scratch table with one in which oversized groups are split.

    Each member of an oversized group is compared with its most likely partner. Members that still
    share a token with another component are then regrouped, transitively, by those tokens.
    """
    # Every block may send rows to every other, so sqrt(n) blocks yield about one row per member.
    n_blocks = _num_blocks(col("n"), col("bytes"), sqrt("n"), tiling).alias("blocks")
    plans = _plan_blocks(members, tiling).filter(
        col("strays") > tiling.first_block_members
    )
    oversized = write_scratch_table(
        plans.select("group", "whole.*").select("group", n_blocks)
    )
    if not row_count(oversized):
        return members
    joined = lookup_join(members, oversized, "group", "inner")
    blocking_keys = find_blocking_keys(
        joined.withColumn("block", _hash_bucket("lead", col("blocks")))
    )
    oversized_members = joined.drop("blocks")
    tracker.extend(_build_partner_tiles(oversized_members, blocking_keys, tracker))

    aggregates = expr("min(node) AS low"), expr(
        "min(component) < max(component) AS is_open"
    )
    tokens = write_scratch_table(
        tracker.label(blocking_keys).groupBy("token").agg(*aggregates).filter("is_open")
    )
    shared_keys = lookup_join(blocking_keys, tokens, "token", "inner")
    edges = write_scratch_table(
        shared_keys.selectExpr("low", "node AS high").distinct()
    )
    groups = connected_components(edges, tiling.final_edges)
    regrouped = tracker.label(
        oversized_members.drop("group").join(groups.toDF("node", "group"), "node")
    )
    remaining = write_scratch_table(
        lookup_join(members, oversized, "group", "left_anti").unionByName(regrouped)
    )
    release(members, oversized, blocking_keys, tokens, edges, groups)
    return remaining


def _build_partner_tiles(
    members: DataFrame, blocking_keys: DataFrame, tracker: _ComponentTracker
) -> DataFrame:
    """Build a tile for each node and its most likely partner, unless they are already connected."""
    best_partner = F.max(struct("rest", "partner"))["partner"].alias("partner")
    candidates = tracker.label(
        blocking_keys.filter("partner != node").groupBy("node").agg(best_partner)
    )
    pairs = write_scratch_table(
        lookup_join(candidates, tracker.labels.toDF("partner", "other"), "partner")
        .filter("component != coalesce(other, partner)")
        .selectExpr("node AS tile", "explode(array(node, partner)) AS member")
        .withColumnRenamed("member", "node")
    )
    return lookup_join(pairs, members, "node", "inner")


def _num_blocks(
    n: Column, size: Column, members: Column | int, tiling: TilingConfig
) -> Column:
    """Return the block count for `n` rows totalling `size` bytes, at `members` rows per block."""
    return least(n, ceil(greatest(n / members, size / tiling.block_bytes)))


def _hash_bucket(salt: str, choices: Column | int) -> Column:
    return pmod(xxhash64("group", "node", lit(salt)), choices)


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per random block of each group.

    Some members are replicated to a second block, so a group's duplicates connect in one pass.
    """
    n_blocks = coalesce("blocks", lit(1))
    primary = _hash_bucket("home", n_blocks)
    secondary = when(
        _hash_bucket("bridge", _BRIDGE_EVERY) == 0, _hash_bucket("visit", n_blocks)
    ).otherwise(primary)
    assigned = members.withColumn(
        "block", explode(array_distinct(array(primary, secondary)))
    )
    tile_columns = {"tile": xxhash64("group", "block"), "component": col("node")}
    return assigned.withColumns(tile_columns).drop("blocks", "block")


def _build_unmatched_tiles(
    members: DataFrame, subgroup_keys: Sequence[Column], tiling: TilingConfig
) -> DataFrame | None:
    """Build tiles pairing each unmatched member with its whole group, or None if there are none.

    Each member is replicated once per block of unmatched members. If that exceeds the number of
    `subgroup_keys`, the group is regrouped by those keys instead.
    """
    plans = write_scratch_table(
        _plan_blocks(members, tiling), noting=["max(stray_blocks)"]
    )
    (max_blocks,) = totals(plans, "max(stray_blocks)")
    if max_blocks is None:
        return None
    planned = lookup_join(members, plans, "group", "inner")
    if not subgroup_keys or max_blocks <= len(subgroup_keys):
        return _build_block_pair_tiles(planned).select(*members.columns, "tile")

    needs_regrouping = col("stray_blocks") > len(subgroup_keys)
    tiles = _build_block_pair_tiles(planned.filter(~needs_regrouping)).select(
        *members.columns, "tile"
    )
    subgroups = explode(array(*(xxhash64("group", key) for key in subgroup_keys)))
    regrouped = (
        planned.filter(needs_regrouping)
        .withColumn("group", subgroups)
        .select(*members.columns)
    )
    subgroup_tiles = _build_unmatched_tiles(regrouped, (), tiling)
    return tiles if subgroup_tiles is None else tiles.union(subgroup_tiles)


def _plan_blocks(members: DataFrame, tiling: TilingConfig) -> DataFrame:
    """Compute the block counts for each group that has unmatched members.

    ``main`` is the group's largest component, and ``strays`` counts the members outside it.
    """
    component_sizes = members.groupBy("group", "component").agg(
        count("*").alias("n"), F.sum("bytes").alias("bytes")
    )
    groups = component_sizes.groupBy("group").agg(
        F.max(struct("n", "bytes", "component")).alias("main"),
        F.sum("n").alias("n"),
        F.sum("bytes").alias("bytes"),
    )
    n_unmatched = col("n") - col("main.n")
    unmatched_bytes = col("bytes") - col("main.bytes")
    unmatched_blocks = _num_blocks(
        n_unmatched, unmatched_bytes, tiling.block_members, tiling
    )
    members_per_block = greatest(
        n_unmatched / unmatched_blocks, lit(tiling.first_block_members)
    )
    return groups.filter(n_unmatched > 0).select(
        "group",
        col("main.component").alias("main"),
        struct("n", "bytes").alias("whole"),
        n_unmatched.alias("strays"),
        unmatched_blocks.alias("stray_blocks"),
        _num_blocks(col("main.n"), col("main.bytes"), members_per_block, tiling).alias(
            "main_blocks"
        ),
    )


def _build_block_pair_tiles(planned: DataFrame) -> DataFrame:
    """Build a tile for each pair of blocks in which at least one holds unmatched members.

    Blocks of unmatched members are numbered first.
    """
    is_unmatched = col("component") != col("main")
    unmatched_blocks = col("stray_blocks")
    main_blocks = col("main_blocks")
    block = when(is_unmatched, _hash_bucket("stray", unmatched_blocks)).otherwise(
        unmatched_blocks + _hash_bucket("main", main_blocks)
    )
    n_partners = unmatched_blocks + when(is_unmatched, main_blocks).otherwise(0)
    tile = xxhash64("group", least("block", "partner"), greatest("block", "partner"))
    return (
        planned.withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .filter("block != partner")
        .withColumn("tile", tile)
    )


def link_tiles(tiles: DataFrame, link: Linker) -> DataFrame:
    """Return a scratch table of the edges found within each ``tile``, at most one per ``component``."""

    def find_new_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_group(batches, "tile"):
            component_ids = rows["component"].to_numpy()
            _, first_rows, inverse = np.unique(
                component_ids, return_index=True, return_inverse=True
            )
            labels = link(rows, first_rows[inverse])
            merged = first_rows[labels[first_rows] != first_rows]
            low, high = np.sort(
                [component_ids[merged], component_ids[labels[merged]]], axis=0
            )
            yield pa.record_batch({"low": low, "high": high})

    partitioned = (
        tiles.drop("group", "node", "bytes")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return write_scratch_table(partitioned.mapInArrow(find_new_edges, EDGE_SCHEMA))


def link_buckets(
    keys: np.ndarray,
    labels: np.ndarray,
    test: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Merge the `labels` of members that match in any column of `keys` and pass `test`.

    Each member scans its bucket cyclically, doubling the distance each round, until it is connected
    to the bucket's first member or has covered the whole bucket. A pair is tested only in the first
    column in which it matches.
    """
    members, columns, starts, sizes = _find_shared_buckets(keys)
    active, distance = np.arange(len(members)), 1
    while True:
        is_connected = labels[members] == labels[members[starts]]
        active = active[~is_connected[active] & (sizes[active] > distance)]
        if not len(active):
            return labels
        steps = np.arange(distance, 2 * distance)
        for batch in np.array_split(
            active, 1 + len(active) * distance // _PAIRS_AT_ONCE
        ):
            source = batch[:, None]
            start = starts[batch, None]
            size = sizes[batch, None]
            target = start + (source - start + steps) % size
            # Past the halfway point, an active target has already covered the pair from its side.
            row, step = np.nonzero(
                (steps < size) & ((2 * steps <= size) | is_connected[target])
            )
            left = members[batch[row]]
            right = members[target[row, step]]
            column = columns[batch[row]]
            labels_differ = labels[left] != labels[right]
            left = left[labels_differ]
            right = right[labels_differ]
            is_first_match = (keys[left] == keys[right]).argmax(axis=1) == column[
                labels_differ
            ]
            left = left[is_first_match]
            right = right[is_first_match]
            passed = test(left, right)
            labels = union_find(labels, left[passed], right[passed])
        distance *= 2


def _find_shared_buckets(keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the member, column, bucket start and bucket size for each entry of a shared bucket.

    Each bucket starts with the member that has the most collisions, as it likely has the most links.
    """
    _, bucket, counts = np.unique(keys.ravel(), return_inverse=True, return_counts=True)
    collisions = counts[bucket].reshape(keys.shape).sum(axis=1)
    shared = np.flatnonzero(counts[bucket] > 1)
    shared = shared[np.lexsort((-collisions[shared // keys.shape[1]], bucket[shared]))]
    offsets = run_offsets(bucket[shared])
    sizes = np.diff(offsets)
    return (
        *np.divmod(shared, keys.shape[1]),
        offsets[:-1].repeat(sizes),
        sizes.repeat(sizes),
    )
