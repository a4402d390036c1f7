"""Mix sources to target weights using a low-discrepancy schedule of fixed-size blocks.

Each source's documents are shuffled and concatenated, with a new shuffle for every epoch its target
requires, and the resulting stream is split into blocks with equal word counts. Slot t of the mix
selects a source by looking up the golden-ratio point t / phi mod 1 in the cumulative weights, and a
source's k-th slot gets its k-th block. In any contiguous range of the mix, every source is
therefore within a few blocks of its target share.

The points are rounded to a lattice with one point per block, so the totals are exact.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starsift.functions.statistics import sums
from starsift.llm.corpus import write_scratch_table
from starsift.llm.words import WORD_PATTERN
from starsift.operators.joins import lookup_join
from starsift.operators.ranking import add_cumulative_position

BLOCK_WORDS = 2048
MAX_EPOCHS = 3

_POINTS_PER_CELL = 1024
_NUM_STRIDE_CANDIDATES = 64


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources.

    `sizes` has ``doc_id, source, size``, and `sources` has ``source, source_size, target``.
    Each row of `pieces` places ``length`` words of the document ``doc_id, source`` at word
    ``offset`` of the block in ``slot``. The piece begins at word ``start`` of the document, which
    has ``size`` words, and belongs to ``epoch``.
    """

    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target``, words ``taken`` and ``source`` per document.

        ``first_slot`` is the first slot that contains the document, or null if it is never sampled.
        """
        sampled = self.pieces.selectExpr(
            "doc_id", "source", "0L AS size", "length AS taken", "slot"
        )
        totals = (
            self.sizes.withColumn("taken", lit(0))
            .unionByName(sampled, allowMissingColumns=True)
            .groupBy("doc_id", "source")
            .agg(*sums("size", "taken"), F.min("slot").alias("first_slot"))
        )
        return lookup_join(totals, self.sources, "source", match_nulls=True).select(
            "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` unchanged and in mix order, once for each time they are sampled.

        A document is positioned by its middle word, so every prefix matches the source weights to
        within one document. A document truncated by its source's target is included if at least
        half of it is sampled.
        """
        middle_pieces = self.pieces.filter(
            "(size - 1) DIV 2 BETWEEN start AND start + length - 1"
        )
        positions = write_scratch_table(
            middle_pieces.select("doc_id", "source", "slot", "offset")
        )
        rows = docs.select("doc_id", "source", struct("*").alias("row"))
        # The input partition id acts as a salt, spreading heavily duplicated rows across tasks.
        rows = rows.withColumn("origin", spark_partition_id())
        join_keys = ["doc_id", "source"]
        sampled = lookup_join(
            rows, positions, join_keys, "inner", match_nulls=True, broadcast=False
        )
        return sampled.orderBy("slot", "offset", "origin").select("row.*")


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return a scratch table of ``doc_id, source`` and ``size`` in words (0 for a null text).

    Null is treated as a regular id or source. Rows with the same id and source count as one
    document, and their sizes are summed.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
    return write_scratch_table(
        docs.groupBy("doc_id", "source").agg(F.sum(word_count).alias("size"))
    )


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix that is `share` times the total of `sizes`, from `compute_document_sizes`.

    `weights` has ``source, weight``. Weights are summed per source, and sources without a positive
    weight are excluded. Each target is capped at `max_epochs` times its source's size, and the
    excess is redistributed to the other sources by weight. Each source contributes its target,
    rounded to a whole word, so its last document may be truncated. Documents without words are
    never sampled. The plan doesn't depend on partitioning.
    """
    if share < 0 or min(max_epochs, block_words) < 1:
        raise ValueError(
            "share can't be negative, and epochs and blocks must be at least 1"
        )
    sources = write_scratch_table(
        _allocate_blocks(
            _compute_target_sizes(sizes, weights, share, max_epochs), block_words
        )
    )
    pieces = _split_streams_into_blocks(sizes, sources, block_words, seed).join(
        _schedule_blocks(sources), ["stream", "block"]
    )
    return MixPlan(
        sizes,
        sources.select("source", "source_size", "target"),
        pieces.select(
            "slot", "offset", "doc_id", "source", "epoch", "start", "length", "size"
        ),
    )


def _compute_target_sizes(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Return ``source, source_size, target``, with uncapped targets proportional to weight."""
    sources = write_scratch_table(
        sizes.select("source", "size")
        .unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(
            coalesce(F.sum("size"), lit(0)).alias("source_size"),
            greatest(F.sum("weight"), lit(0.0)).alias("weight"),
        )
    )
    cap = max_epochs * col("source_size")
    target = least(cap, _solve_words_per_weight(sources, cap, share) * col("weight"))
    return sources.select("source", "source_size", target.alias("target"))


def _solve_words_per_weight(sources: DataFrame, cap: Column, share: float) -> float:
    """Solve by water-filling: redistribute the remaining budget until no more sources hit their cap.

    Each iteration is a single aggregation, so this scales to one source per web host. Each is also
    a step of Newton's method, so few iterations are needed.
    """
    level = 0.0
    while True:
        is_capped = cap <= level * col("weight")
        remaining_words = share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        next_level = sources.agg(try_divide(remaining_words, uncapped_weight)).first()[
            0
        ]
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _allocate_blocks(targets: DataFrame, block_words: int) -> DataFrame:
    """Assign each source a range of points, one per block. The first point is its ``stream`` id."""
    n_blocks = expr(f"(quota + {block_words - 1}) DIV {block_words}")
    quotas = targets.withColumn("quota", F.round("target").cast("bigint"))
    positioned = add_cumulative_position(
        quotas.withColumn("blocks", n_blocks), [], ["source"], weight="blocks"
    )
    return positioned.select(*quotas.columns, "blocks", col("before").alias("stream"))


def _split_streams_into_blocks(
    sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return the document pieces that make up each ``stream`` and ``block``."""
    active_sources = sources.filter("quota > 0").select(
        "source", "stream", "quota", "source_size"
    )
    doc_epochs = (
        lookup_join(
            sizes.filter("size > 0"),
            active_sources,
            "source",
            "inner",
            match_nulls=True,
        )
        .withColumn(
            "epoch", expr("explode(sequence(0, int((quota - 1) DIV source_size)))")
        )
        .withColumn("draw", xxhash64(lit(seed), "epoch", "doc_id"))
    )
    positioned = add_cumulative_position(
        doc_epochs, ["stream"], ["epoch", "draw", "doc_id"], weight="size"
    )
    blocks_expr = (
        f"explode(sequence(before DIV {block_words}, (end - 1) DIV {block_words}))"
    )
    block_start = col("block") * block_words
    piece_start = greatest("before", block_start)
    return (
        positioned.filter("before < quota")
        .withColumn("end", expr("least(before + size, quota)"))
        .withColumn("block", expr(blocks_expr))
        .withColumns(
            {
                "offset": piece_start - block_start,
                "start": piece_start - col("before"),
                "length": least("end", block_start + block_words) - piece_start,
            }
        )
    )


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Map each ``slot`` to the ``stream`` containing its point; ``block`` is its rank in the stream."""
    n_slots = sources.agg(F.sum("blocks")).first()[0] or 0
    point = col("id").cast("decimal(19)") * golden_stride(n_slots) % max(n_slots, 1)
    slots = sources.sparkSession.range(n_slots).select(
        col("id").alias("slot"), point.cast("bigint").alias("point")
    )

    def to_cell(point_expr: str) -> Column:
        return expr(f"({point_expr}) DIV {_POINTS_PER_CELL}")

    cells = sequence(to_cell("stream"), to_cell("stream + blocks - 1"))
    ranges = sources.filter("blocks > 0").select(
        "stream", "blocks", explode(cells).alias("cell")
    )
    assigned = lookup_join(
        slots.withColumn("cell", to_cell("point")), ranges, "cell", "inner"
    ).filter("point BETWEEN stream AND stream + blocks - 1")
    ranked = add_cumulative_position(
        assigned.select("stream", "slot"), ["stream"], ["slot"]
    )
    return ranked.select("slot", "stream", col("before").alias("block"))


def golden_stride(n: int) -> int:
    """Return the stride near n / phi whose multiples cover all `n` points most evenly.

    A lattice's discrepancy is bounded by the sum of the continued-fraction terms of stride / n.
    """

    def discrepancy_bound(stride: int) -> int:
        total, dividend = 0, n
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = (math.isqrt(5 * n * n) - n) // 2
    candidates = range(
        max(1, ideal - _NUM_STRIDE_CANDIDATES), min(n, ideal + _NUM_STRIDE_CANDIDATES)
    )
    coprime = (stride for stride in candidates if math.gcd(stride, n) == 1)
    return min(
        coprime,
        key=lambda stride: (discrepancy_bound(stride), abs(stride - ideal)),
        default=1,
    )
