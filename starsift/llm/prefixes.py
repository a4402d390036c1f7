"""Prune candidate pairs among colliding sets by prefix filtering on their rarest tokens.

Sets that share a template collide in MinHash tables whether or not they are near-duplicates. With
tokens ordered from rare to frequent, the overlap of two sets is bounded by the number of tokens
either has left from their first shared token onward (Xiao et al. 2008). Template tokens sort last,
where the bound is usually too low for a match. The filter has no false negatives.

The ordering requires each token's frequency within its group. Each block of sets computes partial
counts and hash-partitions them into as many shards as there are blocks. Each shard sums the counts
and returns those greater than one. A template is therefore shuffled once per block, and only the
rarest shared tokens are materialised as rows.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from starsift.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    run_offsets,
    to_bytes,
)
from starsift.llm.corpus import write_scratch_table
from starsift.operators.joins import lookup_join
from starsift.session import register_pickle_by_value
from starsift.storage.scratch import release

register_pickle_by_value(__name__)

# Takes the rows of a block, and returns their sets as unsigned 64-bit hashes with offsets.
SetReader = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]

_TOKEN_COUNT_DTYPE = np.dtype([("token", "<u8"), ("n", "<f4")])
_COUNTS_SCHEMA = "group bigint, block bigint, counts binary"
_PREFIX_SCHEMA = "node bigint, token bigint, size bigint, rest bigint"


def find_prefix_tokens(
    members: DataFrame, read_sets: SetReader, percent: int
) -> DataFrame:
    """Return a scratch table of ``node, token`` in which sets `percent` similar share a token.

    `members` assigns each ``node`` to one ``block`` out of the ``blocks`` in its ``group``. In the
    result, ``rest`` is an upper bound on the node's overlap from this token onward, and ``partner``
    is the most likely match for the token.
    """

    def count_block_tokens(block: pa.Table) -> pa.Table:
        return _shard_token_counts(block, read_sets(block)[0])

    def extract_block_prefixes(block: pa.Table, answers: pa.Table) -> pa.Table:
        return _extract_prefixes(block, *read_sets(block), answers, percent)

    blocks = members.groupBy("group", "block")
    shards = blocks.applyInArrow(
        count_block_tokens, f"{_COUNTS_SCHEMA}, shard bigint"
    ).groupBy("group", "shard")
    shared_counts = write_scratch_table(
        shards.applyInArrow(_get_shared_token_counts, _COUNTS_SCHEMA)
    )
    prefix_rows = blocks.cogroup(shared_counts.groupBy("group", "block")).applyInArrow(
        extract_block_prefixes, _PREFIX_SCHEMA
    )
    # ``reach`` is the size of the largest set that can match if this is the first shared token.
    max_match_size = expr(f"{100 + percent} * rest DIV {percent} - size")
    prefixes = write_scratch_table(prefix_rows.withColumn("reach", max_match_size))
    release(shared_counts)

    # In a similar pair, the smaller set's ``reach`` is at least the larger size, and so its own.
    token_bounds = write_scratch_table(
        prefixes.filter("reach >= size")
        .groupBy("token")
        .agg(
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            F.max(struct("reach", "node"))["node"].alias("partner"),
        )
    )
    candidate_tokens = write_scratch_table(
        lookup_join(prefixes, token_bounds, "token", "inner")
        .filter("least_size <= reach AND size <= most_reach")
        .select("node", "token", "rest", "partner")
    )
    release(prefixes, token_bounds)
    return candidate_tokens


def _shard_token_counts(block: pa.Table, tokens: np.ndarray) -> pa.Table:
    """Return the block's token ``counts``, with one row per non-empty ``shard`` (hash range)."""
    counts = np.rec.fromarrays(
        np.unique(tokens, return_counts=True), dtype=_TOKEN_COUNT_DTYPE
    )
    shard_ids = (counts["token"] >> 32) * block["blocks"][0].as_py() >> 32
    offsets = run_offsets(shard_ids)
    return (
        block.select(["group", "block"])
        .take(np.zeros(len(offsets) - 1, np.int64))
        .append_column("counts", to_binary_array(counts, offsets))
        .append_column("shard", [shard_ids[offsets[:-1]].astype(np.int64)])
    )


def _get_shared_token_counts(shard: pa.Table) -> pa.Table:
    data, offsets = to_bytes(shard["counts"])
    counts = data.view(_TOKEN_COUNT_DTYPE).copy()
    token_indices = np.unique(counts["token"], return_inverse=True)[1]
    counts["n"] = np.bincount(token_indices, counts["n"])[token_indices]
    is_shared = counts["n"] > 1
    offsets = lengths_to_offsets(is_shared)[offsets // _TOKEN_COUNT_DTYPE.itemsize]
    block_keys = shard.select(["group", "block"])
    packed_counts = to_binary_array(counts[is_shared], offsets)
    return block_keys.append_column("counts", packed_counts).filter(
        np.diff(offsets) > 0
    )


def _extract_prefixes(
    block: pa.Table,
    tokens: np.ndarray,
    offsets: np.ndarray,
    answers: pa.Table,
    percent: int,
) -> pa.Table:
    """Return each set's shared tokens whose suffix covers at least `percent` of the set."""
    shared_counts = np.frombuffer(
        b"".join(answers["counts"].to_pylist()), _TOKEN_COUNT_DTYPE
    )
    shared_counts = shared_counts[shared_counts["token"].argsort()]
    positions = np.flatnonzero(np.isin(tokens, shared_counts["token"]))
    tokens = tokens[positions]
    set_indices = offsets.searchsorted(positions, "right") - 1
    frequencies = shared_counts["n"][shared_counts["token"].searchsorted(tokens)]
    sorted_tokens = tokens[np.lexsort((tokens, -frequencies, set_indices))]
    sizes = np.diff(offsets)[set_indices]
    suffix_lengths = (
        1 + np.arange(len(set_indices)) - set_indices.searchsorted(set_indices)
    )
    columns = {
        "node": block["node"].take(set_indices),
        "token": sorted_tokens.view(np.int64) ^ block["group"][0].as_py(),
        "size": sizes,
        "rest": suffix_lengths,
    }
    return pa.table(columns).filter(100 * suffix_lengths >= percent * sizes)
