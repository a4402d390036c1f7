"""Find duplicate passages across paragraph boundaries, using MinHash LSH on content-defined units.

Paragraph-level similarity misses passages inside a long paragraph or spanning several short ones.

1. Units (see `UnitConfig`) are MinHashed and banded. Colliding units form a cluster, whose first
   unit outside already removed text is the *keeper*, the canonical copy. The shingle that produced
   their shared min-hash aligns the other units with it.
2. Along that alignment, passages are verified by the Jaccard similarity of all their shingles.
   Exact matching only determines the boundaries of a verified passage.
3. A passage is removed only where the matching keeper text is not itself marked for removal.

Texts are compared one *cell* (a fixed-size word window) of the keeper at a time, so row size does
not grow with document or cluster size.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    expr,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
)

from starsift.llm.arrays import rebatch_by_text_size
from starsift.llm.corpus import find_multi_row_groups, write_scratch_table
from starsift.llm.spans import SPAN_SCHEMA, excerpts, merge_spans
from starsift.llm.units import UnitConfig, read_hashes
from starsift.operators.joins import HotKeyDetector, lookup_join
from starsift.session import register_pickle_by_value
from starsift.storage.scratch import release

register_pickle_by_value(__name__)

# Each cell is read with margins wide enough to contain any minimum-length duplicate overlapping it.
_CELL_WORDS = 128
# The gaps between a keeper's removed spans, shifted to the position of the duplicate passage.
_REMAINING_SPANS_SQL = """inline(zip_with(
    array_prepend(coalesce(taken.end, array()), start - shift),
    array_append(coalesce(taken.start, array()), end - shift),
    (a, b) -> struct(greatest(start, a + shift) AS start, least(end, b + shift) AS end)))"""


def find_duplicate_passages(
    texts: DataFrame, removed_spans: DataFrame, unit_config: UnitConfig
) -> DataFrame:
    """Return a scratch table of spans to remove in addition to the merged `removed_spans`."""
    pairs = _find_candidate_alignments(texts, removed_spans, unit_config)
    verified_spans = _verify_alignments(texts, pairs, unit_config)
    removed_by_cell = _group_spans_by_cell(
        merge_spans(verified_spans.select(removed_spans.columns).union(removed_spans)),
        unit_config.min_words,
    )
    spans = write_scratch_table(
        lookup_join(
            verified_spans,
            removed_by_cell.withColumnRenamed("doc_id", "keeper_id"),
            ["keeper_id", "cell"],
        )
        .selectExpr("doc_id", _REMAINING_SPANS_SQL)
        .filter(f"end - start >= {unit_config.n_words}")
    )
    release(pairs, verified_spans, removed_by_cell)
    return spans


def _group_spans_by_cell(spans: DataFrame, margin: int) -> DataFrame:
    """Return a scratch table of the spans (``taken``) overlapping each ``doc_id, cell``.

    Each cell is extended by `margin` words on both sides.
    """
    first_word = f"greatest(start - {margin}, 0)"
    last_word = f"(end - 1 + {margin})"
    cells = expr(
        f"explode(sequence({first_word} DIV {_CELL_WORDS}, {last_word} DIV {_CELL_WORDS}))"
    )
    sorted_spans = sort_array(collect_list(struct("start", "end"))).alias("taken")
    return write_scratch_table(
        spans.withColumn("cell", cells).groupBy("doc_id", "cell").agg(sorted_spans)
    )


def _find_candidate_alignments(
    texts: DataFrame, removed_spans: DataFrame, unit_config: UnitConfig
) -> DataFrame:
    """Return a scratch table of candidate alignments.

    In each row, ``doc_id`` may duplicate a ``cell`` of ``keeper_id``, offset by ``shift`` words.
    """
    bands = write_scratch_table(
        texts.mapInArrow(unit_config.bands, "doc_id bigint, place bigint, group bigint")
    )
    collisions, buckets = find_multi_row_groups(bands)
    removed_by_cell = _group_spans_by_cell(removed_spans, margin=0)
    is_removed_sql = (
        "coalesce(exists(taken, s -> s.start <= place AND place < s.end), false)"
    )
    members = write_scratch_table(
        collisions.selectExpr(
            "group", "doc_id", "place", f"place DIV {_CELL_WORDS} AS cell"
        )
        .join(removed_by_cell.hint("shuffle_hash"), ["doc_id", "cell"], "left")
        .selectExpr("group", "doc_id", "place", f"{is_removed_sql} AS is_gone")
    )
    release(bands, removed_by_cell)

    first_unit = F.min(struct("doc_id", "place")).alias("keeper")
    keepers = write_scratch_table(
        members.filter("NOT is_gone").groupBy("group").agg(first_unit)
    )
    hot_key_detector = HotKeyDetector(members, {"group": buckets})
    pairs = write_scratch_table(
        lookup_join(
            members, keepers, "group", "inner", hot=hot_key_detector, broadcast=False
        )
        .selectExpr(
            "doc_id",
            "keeper.doc_id AS keeper_id",
            f"keeper.place DIV {_CELL_WORDS} AS cell",
            "place - keeper.place AS shift",
        )
        .filter(
            f"keeper_id < doc_id OR keeper_id = doc_id AND shift >= {unit_config.min_words}"
        )
        .distinct()
    )
    release(buckets, members, keepers)
    return pairs


def _verify_alignments(
    texts: DataFrame, pairs: DataFrame, unit_config: UnitConfig
) -> DataFrame:
    """Return a scratch table of the `pairs` with the span of each matching passage."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            row_indices, starts, ends = unit_config.similar_passages(
                batch["text"], batch["keeper_text"]
            )
            excerpt_starts = batch["start"].to_numpy()[row_indices]
            span_columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": excerpt_starts + starts,
            }
            keeper_columns = {
                name: batch[name].take(row_indices)
                for name in ("keeper_id", "cell", "shift")
            }
            yield pa.record_batch(
                span_columns | {"end": excerpt_starts + ends} | keeper_columns
            )

    all_excerpts = write_scratch_table(
        excerpts(
            texts, _collect_comparison_spans(pairs, unit_config.min_words), read_hashes
        ).drop("end")
    )
    candidate_excerpts = all_excerpts.select(
        "doc_id", "start", "text", inline("alignments")
    )
    cell_sql = f"(start + {unit_config.min_words}) DIV {_CELL_WORDS} AS cell"
    keeper_excerpts = all_excerpts.filter("is_keeper").selectExpr(
        "doc_id AS keeper_id", cell_sql, "text AS keeper_text"
    )
    excerpt_pairs = lookup_join(
        candidate_excerpts,
        keeper_excerpts,
        ["keeper_id", "cell"],
        "inner",
        broadcast=False,
    )
    verified_spans = write_scratch_table(
        excerpt_pairs.mapInArrow(
            compare_batches,
            f"{SPAN_SCHEMA}, keeper_id bigint, cell bigint, shift bigint",
        )
    )
    release(all_excerpts)
    return verified_spans


def _collect_comparison_spans(pairs: DataFrame, margin: int) -> DataFrame:
    """Return the distinct spans that `pairs` compare, with ``is_keeper`` and ``alignments``.

    A span has at most one alignment per band of its units. Attaching them before extracting the
    excerpt lets it be shuffled directly to its keepers, without an intermediate join.
    """
    window_start = col("cell") * _CELL_WORDS - margin
    alignment = struct("keeper_id", "cell", "shift").alias("alignment")
    return (
        pairs.select("doc_id", (window_start + col("shift")).alias("start"), alignment)
        .union(pairs.select("keeper_id", window_start, lit(None)))
        .groupBy("doc_id", "start")
        .agg(
            bool_or(isnull("alignment")).alias("is_keeper"),
            collect_list("alignment").alias("alignments"),
        )
        .withColumn("end", col("start") + _CELL_WORDS + 2 * margin)
    )
