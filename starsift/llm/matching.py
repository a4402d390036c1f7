"""Column expressions that find regex matches and their offsets without a shuffle."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

CONTEXT_CHARS = 40


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding re-evaluation per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(items: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in a logarithmic number of passes."""

    def apply_pass(acc: Column, pass_index: Column) -> Column:
        step = call_function("shiftleft", lit(1), pass_index)
        return transform(
            acc,
            lambda item, i: when(i >= step, combine(acc[i - step], item)).otherwise(
                item
            ),
        )

    def scan(items: Column) -> Column:
        passes = sequence(lit(0), log2(size(items) + 1).cast("int"))
        return aggregate(passes, items, apply_pass)

    return bind_once(items, scan)


def find_regex_matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches of `pattern`, which must not match the empty string.

    Each match has its ``value``, its ``start`` and ``end`` offsets in code points, and up to
    `CONTEXT_CHARS` characters ``before`` and ``after`` it, truncated at the adjacent matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(prefix_scan(segment_lengths, add), build_match)

    def locate_matches(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern))
        return bind_once(gaps, lambda gaps: build_matches(values, gaps))

    return bind_once(regexp_extract_all(text, lit(pattern), lit(0)), locate_matches)
