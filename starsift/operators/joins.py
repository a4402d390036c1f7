"""Skew-aware joins against lookup tables of any size, using broadcasting or key salting."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    element_at,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from starsift.session import MAX_PARTIAL_SKETCHES, get_shuffle_partitions
from starsift.storage.scratch import noted_size
from starsift.storage.sizes import decoded_size, estimate_size_in_bytes

# A key with under 1/MAX_HOT_KEYS of the rows is at most one core's share on a very large cluster.
MAX_HOT_KEYS = 4000
# Salts are hash-partitioned, so many are needed per partition to balance the load.
_SALTS_PER_PARTITION = 32
# Narrow rows take several times their shuffle size in memory, so tasks are capped by row count.
ROWS_PER_TASK = 1_000_000
_SALT = "_salt"
_LEAST_FIELD_BYTES = 8


def can_broadcast(df: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold`` once it is decoded.

    A table that looks small is measured, unless its size was noted when it was written. Spark takes
    an aggregate to be as large as its input, so `materialize` one before asking.
    """
    if not _is_estimated_broadcastable(df):
        return False
    threshold = _get_broadcast_threshold(df)
    recorded_size = noted_size(df)
    return (
        recorded_size is not None
        and recorded_size <= threshold
        or decoded_size(df) <= threshold
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _is_estimated_broadcastable(df: DataFrame) -> bool:
    return estimate_size_in_bytes(df) <= _get_broadcast_threshold(df)


class HotKeyDetector:
    """Detects hot keys in `df`: those that would fill at least half a shuffle partition alone.

    Each key column is scanned lazily and at most once, so share one instance across all joins of
    the same DataFrame. `key_counts` optionally maps key columns to DataFrames with a precomputed
    row count ``n`` per value; those columns are not scanned. Pass `n_rows`, if known, to avoid
    measuring `df`.
    """

    def __init__(
        self,
        df: DataFrame,
        key_counts: Mapping[str, DataFrame] | None = None,
        n_rows: int = 0,
    ):
        self._rows, self._n_rows = df, n_rows
        self._counts = {
            (key,): counts_df for key, counts_df in (key_counts or {}).items()
        }
        self._found: dict[tuple[str, ...], dict[int, int]] = {}

    def covers(self, keys: Sequence[str]) -> bool:
        """Return whether the DataFrame contains all the given key columns."""
        return set(keys) <= set(self._rows.columns)

    def is_negligible(self) -> bool:
        """Return whether the DataFrame is small enough for a single task."""
        min_bytes = self._n_rows * len(self._rows.columns) * _LEAST_FIELD_BYTES
        return min_bytes <= _get_broadcast_threshold(self._rows) and can_broadcast(
            self._rows
        )

    def salts(self, keys: Sequence[str]) -> dict[int, int]:
        """Return the number of salt buckets for each hot value of `keys`, keyed by its hash."""
        keys = tuple(keys)
        if keys not in self._found:
            self._found[keys] = self._scan(keys)
        return self._found[keys]

    def is_hot(self, key: str) -> Column:
        """Return a predicate for rows whose `key` value is hot."""
        return xxhash64(key).isin(list(self.salts([key])))

    def partitions(self, weight: float = 1) -> int:
        """Return a partition count that uses all cores and keeps tasks within `ROWS_PER_TASK`.

        Each row counts as `weight` narrow rows.
        """
        self._n_rows = self._n_rows or self._rows.count()
        n_cores = self._rows.sparkSession.sparkContext.defaultParallelism
        return max(n_cores, math.ceil(self._n_rows * weight / ROWS_PER_TASK))

    def _scan(self, keys: tuple[str, ...]) -> dict[int, int]:
        n_partitions = get_shuffle_partitions(self._rows.sparkSession)
        max_keys = min(2 * n_partitions, MAX_HOT_KEYS)
        key_hash = xxhash64(*keys).alias("hash")
        if (counts_df := self._counts.get(keys)) is not None:
            top_keys = counts_df.select(key_hash, "n").orderBy(desc("n")).take(max_keys)
            n_rows = self._n_rows or counts_df.agg(F.sum("n")).first()[0]
        else:
            top_keys, n_rows = (
                self._rows.select(key_hash)
                .coalesce(MAX_PARTIAL_SKETCHES)
                .agg(
                    expr(f"approx_top_k(hash, {max_keys}, {8 * max_keys})"), count("*")
                )
                .first()
            )
        self._n_rows = n_rows or 0
        return {
            hash_value: math.ceil(n / n_rows * n_partitions * _SALTS_PER_PARTITION)
            for hash_value, n in top_keys
            if n * max_keys >= n_rows
        }


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    hot: HotKeyDetector | None = None,
    broadcast: bool = True,
    weight: float | None = None,
) -> DataFrame:
    """Equi-join `df` to `lookup_df`; `how` is left, inner, left_semi or left_anti.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled, with hot
    keys salted and their lookup rows replicated for each salt.

    `match_nulls` makes the join null-safe. Disable `broadcast` when the lookup table is about as
    large as `df`: sending it to every executor costs more than shuffling both sides.

    Spark sizes tasks by shuffle bytes, so wide rows that compress well would spill. Pass `weight`,
    the row width as a multiple of a narrow row, to size tasks by row count instead.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if broadcast and can_broadcast(lookup_df):
        return _equi_join(df, F.broadcast(lookup_df), keys, how, match_nulls)

    hot = hot if hot and hot.covers(keys) else HotKeyDetector(df)
    salt_counts = {} if hot.is_negligible() else hot.salts(keys)
    # Force a sort-merge join, or Spark would broadcast a side whose size it underestimates.
    if (
        _is_estimated_broadcastable(lookup_df)
        or how == "inner"
        and _is_estimated_broadcastable(df)
        and not can_broadcast(df)
    ):
        lookup_df = lookup_df.hint("merge")
    if salt_counts:
        cast_keys = [col(key).try_cast(df.schema[key].dataType) for key in keys]
        exploded_salts = explode(
            sequence(lit(1), _get_salt_count(cast_keys, salt_counts))
        )
        df, lookup_df = _add_salt(df, keys, salt_counts), lookup_df.withColumn(
            _SALT, exploded_salts
        )
        keys = [*keys, _SALT]
    if weight and not hot.is_negligible():
        df = df.repartition(hot.partitions(weight), *keys)
    joined_df = _equi_join(df, lookup_df, keys, how, match_nulls)
    return joined_df.drop(_SALT) if salt_counts else joined_df


def left_join_skewed_table(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run a left `lookup_join` against a table that may itself be skewed, such as unvalidated input.

    For the hot keys of `lookup_df`, the join sides are swapped so that its rows are the ones salted.
    """
    hot_keys = {} if can_broadcast(lookup_df) else HotKeyDetector(lookup_df).salts(on)
    if not hot_keys:
        return lookup_join(df, lookup_df, on)
    is_hot = xxhash64(*on).isin(list(hot_keys))
    hot_joined_df = lookup_join(
        lookup_df.filter(is_hot), df.filter(is_hot), on, "inner"
    )
    return lookup_join(df.filter(~is_hot), lookup_df.filter(~is_hot), on).unionByName(
        hot_joined_df
    )


def repartition_with_salt(df: DataFrame, key: str, hot: HotKeyDetector) -> DataFrame:
    """Repartition by `key`, salting hot keys to spread them across partitions.

    Use before an aggregation whose state is much wider than its input and whose key cardinality is
    too high for map-side combining: this shuffles the narrow rows instead of a wide state per row.
    """
    salt_counts = hot.salts([key])
    df, keys = (
        (_add_salt(df, [key], salt_counts), [key, _SALT])
        if salt_counts
        else (df, [key])
    )
    return df.repartition(hot.partitions(), *keys).drop(_SALT)


def _get_salt_count(
    keys: Sequence[Column | str], salt_counts: Mapping[int, int]
) -> Column:
    key_hash = xxhash64(*keys)
    salt_count_map = expr(
        f"map({', '.join(f'{hash_value}L, {n}' for hash_value, n in salt_counts.items())})"
    )
    return when(
        key_hash.isin(list(salt_counts)), element_at(salt_count_map, key_hash)
    ).otherwise(1)


def compute_salt_hash(df: DataFrame) -> Column:
    """Return a deterministic hash for distributing a hot key's rows across salt buckets."""
    # A retried task must send each row to the same partition, so the hash cannot depend on row
    # order or floating-point values. Including the source partition ID spreads exact duplicates.
    integer_cols = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    return F.hash(spark_partition_id(), *integer_cols)


def _add_salt(
    df: DataFrame, keys: list[str], salt_counts: Mapping[int, int]
) -> DataFrame:
    return df.withColumn(
        _SALT, pmod(compute_salt_hash(df), _get_salt_count(keys, salt_counts)) + 1
    )


def _equi_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: list[str],
    how: str,
    match_nulls: bool,
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    equality_op = "<=>" if match_nulls else "="
    condition = " AND ".join(
        f"`{key}` {equality_op} `{alias}`" for key, alias in key_aliases.items()
    )
    joined_df = left_df.join(
        right_df.withColumnsRenamed(key_aliases), expr(condition), how
    )
    return joined_df.drop(*key_aliases.values())
