"""Bloom filters and filter cascades, built and queried using only DataFrame operations.

A cascade (Larisch et al. 2017) gives exact membership for keys in a known universe. Level one
contains the member keys, level two the false positives of level one, level three the member keys
that are false positives of level two, and so on until a level has no false positives.
"""

import math
import struct
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    substring,
    transform,
    xxhash64,
)

from starsift.llm.corpus import write_scratch_table
from starsift.storage.scratch import release

# The cascade is sent to every task. This fits about ten million members in a trillion-key universe.
MAX_CASCADE_BYTES = 32 << 20

_LATER_LEVEL_ERROR_RATE = 1 / 8


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit `words`. Different seeds give independent false positives."""

    words: Sequence[int]
    n_hashes: int
    seed: int

    @staticmethod
    def words_for(n_keys: int, error_rate: float) -> int:
        """Return the number of 64-bit words needed for the given false positive rate."""
        return math.ceil(-n_keys * math.log(error_rate) / math.log(2) ** 2 / 64)

    @classmethod
    def build(
        cls, keys: DataFrame, n_keys: int, error_rate: float, seed: int
    ) -> "BloomFilter":
        """Build a filter from the `n_keys` values in the ``key`` column."""
        words = [0] * cls.words_for(n_keys, error_rate)
        bloom = cls(words, math.ceil(-math.log2(error_rate)), seed)
        bits = transform(bloom._probes(), lambda probe: bloom._bit(col("key"), probe))
        nonzero_words = (
            keys.select(explode(bits).alias("bit"))
            .groupBy(expr("bit DIV 64"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        )
        for index, word in nonzero_words.collect():
            words[index] = word
        return bloom

    def might_contain(self, key: Column) -> Column:
        """Test membership of `key`, with possible false positives but no false negatives."""
        bits = lit(struct.pack(f"<{len(self.words)}q", *self.words))

        def is_set(probe: Column) -> Column:
            bit = self._bit(key, probe)
            byte = substring(bits, shiftright(bit, 3).cast("int") + 1, 1)
            return getbit(conv(F.hex(byte), 16, 10).cast("int"), bit % 8) == 1

        return forall(self._probes(), is_set)

    def _probes(self) -> Column:
        return sequence(lit(1), lit(self.n_hashes))

    def _bit(self, key: Column, probe: Column) -> Column:
        return pmod(xxhash64(lit(self.seed), probe, key), lit(64 * len(self.words)))


@dataclass(frozen=True)
class Cascade:
    """A Bloom filter cascade that gives exact membership within the universe it was built on."""

    levels: Sequence[BloomFilter]

    @staticmethod
    def parts_for(n_members: int, universe_size: int, max_bytes: int) -> int:
        """Return the number of hash partitions needed for each one's cascade to fit `max_bytes`.

        The later levels hold about 1.3 keys per member in total. Half of `max_bytes` is headroom.
        """
        if not n_members:
            return 1
        n_words = BloomFilter.words_for(
            n_members, _first_level_error_rate(n_members, universe_size)
        )
        n_words += BloomFilter.words_for(2 * n_members, _LATER_LEVEL_ERROR_RATE)
        return math.ceil(2 * 8 * n_words / max_bytes)

    @classmethod
    def build(
        cls,
        members: DataFrame,
        universe: DataFrame,
        universe_size: int,
        max_bytes: int = MAX_CASCADE_BYTES,
    ) -> "Cascade":
        """Build a cascade from the ``key`` columns of `members` and `universe`.

        Keys may be duplicated, and `universe_size` may be an estimate. The first level yields about
        as many false positives as there are members, so the universe is scanned once and never
        shuffled, and the cascade grows only logarithmically with the universe size.
        Raises ValueError before building any level that would take the total over `max_bytes`.
        """
        levels: list[BloomFilter] = []

        def add_level(keys: DataFrame, n_keys: int, error_rate: float) -> Column:
            n_words = BloomFilter.words_for(n_keys, error_rate)
            if 8 * (n_words + sum(len(level.words) for level in levels)) > max_bytes:
                raise ValueError(f"the cascade needs more than {max_bytes} bytes")
            levels.append(BloomFilter.build(keys, n_keys, error_rate, seed=len(levels)))
            return levels[-1].might_contain(col("key"))

        if not (n_members := members.count()):
            return cls(levels)
        is_match = add_level(
            members, n_members, _first_level_error_rate(n_members, universe_size)
        )
        candidates = write_scratch_table(
            universe.filter(is_match)
            .select("key", lit(False).alias("is_listed"))
            .union(members.select("key", lit(True)))
            .groupBy("key")
            .agg(F.max("is_listed").alias("is_listed"))
        )
        false_positives = candidates.filter("NOT is_listed")
        inserted = candidates.filter("is_listed")
        while n_false_positives := false_positives.count():
            is_match = add_level(
                false_positives, n_false_positives, _LATER_LEVEL_ERROR_RATE
            )
            false_positives, inserted = inserted.filter(is_match), false_positives
        release(candidates)
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Test membership of a key in the universe. The first non-matching level sets the result."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member


def _first_level_error_rate(n_members: int, universe_size: int) -> float:
    return n_members / max(universe_size, 2 * n_members)
