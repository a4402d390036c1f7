"""Bloom filter pre-filtering for joins, so rows that cannot match are not shuffled."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, lit

from starsift.storage.scratch import row_count

# The filter is sent to every task, so its size is capped regardless of the number of keys.
MAX_BLOOM_FILTER_BYTES = 32 << 20

# Gives a false positive rate of about 2%.
_BITS_PER_KEY = 10
_MIN_BITS_PER_KEY = 2
_NUM_HASHES = 4


def build_bloom_predicate(
    table: DataFrame, key: str, max_bytes: int = MAX_BLOOM_FILTER_BYTES
) -> Column:
    """Build an approximate membership predicate for the integer `key` of a materialized table.

    Uses a blocked Bloom filter, with all of a key's bits in one word. There are no false negatives,
    and null is treated as a regular key. Once the size is capped by `max_bytes`, more keys raise
    the false positive rate until the predicate is always true.
    """
    n_keys = row_count(table)
    if not 0 < n_keys * _MIN_BITS_PER_KEY <= 8 * max_bytes:
        return lit(n_keys > 0)
    bitset = np.zeros(
        min(math.ceil(n_keys * _BITS_PER_KEY / 64), max_bytes // 8), np.int64
    )
    hash_expr = f"xxhash64(bigint(`{key}`))"
    word_index = expr(
        f"int(pmod(shiftright({hash_expr}, {6 * _NUM_HASHES}), {len(bitset)}))"
    )
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {6 * n}) & 63))"
        for n in range(_NUM_HASHES)
    )
    mask = expr(" | ".join(bit_exprs))

    word_masks = table.groupBy(word_index).agg(bit_or(mask)).toArrow()
    bitset[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    # Use a scalar subquery to keep the bitset out of query plan strings and logs.
    bitset_table = pa.table(
        {"words": pa.ListArray.from_arrays([0, len(bitset)], bitset)}
    )
    return (
        table.sparkSession.createDataFrame(bitset_table)
        .scalar()[word_index]
        .bitwiseAND(mask)
        == mask
    )
