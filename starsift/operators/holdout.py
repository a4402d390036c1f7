"""Draw an exact, repeatable share of the ratings from each rating stratum.

Rows are ordered by a seeded hash, and each stratum holds out its first rows. There are at most four
strata, so ranking within them would sort the whole table in four tasks. Instead, counts per range
of hashes narrow down where each stratum's sample ends, and only that sliver is ranked. Whether a
row is held is then a comparison with the last held row, and the ratings are never shuffled.
"""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    equal_null,
    expr,
    lit,
    md5,
    shiftright,
    substring,
    when,
)

from starsift.functions.scale import is_valid_rating
from starsift.functions.vectors import sql_double
from starsift.operators.stacking import union_all
from starsift.storage.scratch import materialize

DEFAULT_SHARE = 0.1
DEFAULT_SEED = 1

# The most distinct rows that one task should expect to rank.
MAX_RANKED_ROWS = 1_000_000

# Hashing is the costly part, so the hash's first byte is computed once and stored as ``_key``.
# Only the rows that tie with a stratum's last held row on that byte are hashed again.
_FIRST_BITS = 8
_FURTHER_BITS = 13


@dataclass(frozen=True)
class HoldoutSample:
    """A drawn sample.

    `flagged` holds all rows with ``stratum`` and ``held``. The same rows also come in two parts:
    `front`, flagged likewise, reaches to the last held row, and the plain `rest` is cheap to read.
    """

    flagged: DataFrame
    front: DataFrame
    rest: DataFrame


@dataclass(frozen=True)
class _Sliver:
    """The leading key bits within which a stratum's sample ends, and the rows it takes there."""

    bits: int
    prefix: int
    quota: int

    def narrow(self, bits: int, rows_per_prefix: Mapping[int, int]) -> "_Sliver":
        prefixes = sorted(rows_per_prefix)
        before = [0, *accumulate(rows_per_prefix[prefix] for prefix in prefixes)]
        last = bisect_left(before, self.quota) - 1
        return _Sliver(bits, prefixes[last], self.quota - before[last])


def sample_stratified_holdout(
    ratings: DataFrame, share: float = DEFAULT_SHARE, seed: int = DEFAULT_SEED
) -> HoldoutSample:
    """Hold out ceil(share x n) of each stratum's n rows.

    Strata lie between the quartiles of the rating. Rows are taken in order of the MD5 of
    ``seed|user_id|movie_id|ts``, then of their rating and of any further columns, nulls last. The
    sample thus depends on the rows' values alone, not on their order or partitioning.
    """
    if not 0 < share < 1:
        raise ValueError(f"the hold-out share must lie between 0 and 1, not {share}")
    identity = ("user_id", "movie_id", "ts")
    digest = md5(concat_ws("|", lit(seed), *identity))
    key = _extract_hash_prefix(digest, _FIRST_BITS).cast("int")
    keyed = materialize(ratings.withColumn("_key", key), compact=True)

    histogram = _count_by_rating_and_prefix(keyed)
    cuts = compute_stratum_boundaries(
        {rating: counts.total() for rating, counts in histogram.items()}
    )
    stratum = " + ".join(["0", *(f"int(rating > {sql_double(cut)})" for cut in cuts)])
    rows = keyed.withColumn("stratum", expr(stratum))
    if not histogram:
        nothing = rows.withColumn("held", lit(False)).drop("_key")
        return HoldoutSample(nothing, nothing, keyed.drop("_key"))

    strata = defaultdict(Counter)
    for rating, counts in histogram.items():
        strata[bisect_left(cuts, rating)] += counts
    order = {"_key": col("_key"), "_digest": digest, "rating": col("rating")}
    order |= {name: col(name) for name in ratings.columns if name not in identity}
    last_rows = _find_cutoff_rows(
        rows, _find_cutoff_ranges(rows, strata, share, digest), order
    )

    flagged = _flag_holdout_rows(rows, last_rows, order)
    in_front = col("_key") <= max(last["_key"] for last in last_rows)
    parts = (flagged, flagged.filter(in_front), keyed.filter(~in_front))
    return HoldoutSample(*(part.drop("_key") for part in parts))


def compute_stratum_boundaries(rows_per_rating: Mapping[float, int]) -> list[float]:
    """The distinct, interpolated quartiles and maximum of the ratings that exceed their minimum."""
    if not rows_per_rating:
        return []
    values = sorted(rows_per_rating)
    ends = list(accumulate(rows_per_rating[value] for value in values))

    def quartile(number: int) -> float:
        at = Fraction(number * (ends[-1] - 1), 4)
        below, above = (
            values[bisect_right(ends, i)] for i in (math.floor(at), math.ceil(at))
        )
        return below + float(at % 1) * (above - below)

    return sorted({quartile(number) for number in (1, 2, 3, 4)} - {values[0]})


def _extract_hash_prefix(digest: Column, bits: int) -> Column:
    digits = math.ceil(bits / 4)
    leading = conv(substring(digest, 1, digits), 16, 10).cast("bigint")
    return shiftright(leading, 4 * digits - bits)


def _count_by_rating_and_prefix(keyed: DataFrame) -> dict[float, Counter]:
    """Ten ratings by 256 prefixes at most: all ratings off the scale are counted as one."""
    counts = keyed.groupBy(when(is_valid_rating(), col("rating")), "_key").count()
    histogram = defaultdict(Counter)
    for rating, prefix, n in counts.collect():
        histogram[rating][prefix] = n
    if None in histogram:
        raise ValueError(
            f"{histogram[None].total()} ratings are missing or off the scale"
        )
    return histogram


def _find_cutoff_ranges(
    rows: DataFrame, strata: dict[int, Counter], share: float, digest: Column
) -> dict[int, _Sliver]:
    """Each further pass makes the slivers 8,192 times thinner; a trillion rows take one."""
    bits, slivers = _FIRST_BITS, {}
    for stratum, counts in strata.items():
        quota = math.ceil(Fraction(str(share)) * counts.total())
        slivers[stratum] = _Sliver(0, 0, quota).narrow(bits, counts)

    while max(counts.total() for counts in strata.values()) > MAX_RANKED_ROWS * 2**bits:
        bits += _FURTHER_BITS
        finer = defaultdict(dict)
        counts = (
            _filter_to_cutoff_ranges(rows, slivers, digest)
            .groupBy("stratum", _extract_hash_prefix(digest, bits))
            .count()
        )
        for stratum, prefix, n in counts.collect():
            finer[stratum][prefix] = n
        slivers = {no: sliver.narrow(bits, finer[no]) for no, sliver in slivers.items()}
    return slivers


def _select_by_stratum(values: Mapping[int, object]) -> Column:
    return coalesce(
        *(when(expr(f"stratum = {no}"), value) for no, value in values.items())
    )


def _filter_to_cutoff_ranges(
    rows: DataFrame, slivers: dict[int, _Sliver], digest: Column
) -> DataFrame:
    def test(sliver: _Sliver) -> Column:
        is_near = col("_key") == sliver.prefix >> (sliver.bits - _FIRST_BITS)
        return is_near & (_extract_hash_prefix(digest, sliver.bits) == sliver.prefix)

    return rows.filter(
        _select_by_stratum({no: test(sliver) for no, sliver in slivers.items()})
    )


def _find_cutoff_rows(
    rows: DataFrame, slivers: dict[int, _Sliver], order: dict[str, Column]
) -> list[Row]:
    """Each stratum's last held row, with its number of ``_copies`` and how many are ``_taken``."""
    quota = _select_by_stratum(
        {stratum: sliver.quota for stratum, sliver in slivers.items()}
    )
    in_order = Window.partitionBy("stratum").orderBy(*map(asc_nulls_last, order))
    return (
        _filter_to_cutoff_ranges(rows, slivers, order["_digest"])
        .groupBy(*rows.columns)
        .agg(count("*").alias("_copies"))
        .withColumns(order)
        .withColumn("_taken", quota - F.sum("_copies").over(in_order) + col("_copies"))
        .filter("_taken BETWEEN 1 AND _copies")
        .collect()
    )


def _flag_holdout_rows(
    rows: DataFrame, last_rows: list[Row], order: dict[str, Column]
) -> DataFrame:
    held = _select_by_stratum(
        {last["stratum"]: _sorts_at_or_before(last, order) for last in last_rows}
    )
    flagged = rows.withColumn("held", held)
    divided = [last for last in last_rows if last["_taken"] < last["_copies"]]
    if not divided:
        return flagged

    # No comparison can tell copies apart. Where the sample ends among them they are laid out
    # afresh from a range, which any number of tasks can share.
    is_divided, laid_out = [], []
    for last in divided:
        values = {
            field.name: lit(last[field.name]).cast(field.dataType)
            for field in rows.schema
        }
        is_divided.append(
            reduce(and_, (equal_null(name, values[name]) for name in values))
        )
        copies = rows.sparkSession.range(last["_copies"])
        laid_out.append(
            copies.selectExpr(f"id < {last['_taken']} AS held").withColumns(values)
        )
    return union_all([flagged.filter(~reduce(or_, is_divided)), *laid_out])


def _sorts_at_or_before(last: Row, order: dict[str, Column]) -> Column:
    """Whether a row comes no later than `last`, with nulls last."""
    result = lit(True)
    for name, column in reversed(order.items()):
        value = last[name]
        earlier = lit(True) if value is None else coalesce(column < value, lit(False))
        result = when(column.eqNullSafe(value), result).otherwise(earlier)
    return result
