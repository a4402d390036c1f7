"""Operations on document spans: ``doc_id, start, end``, in zero-based word offsets, end exclusive."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    sort_array,
    struct,
)

from starsift.llm.arrays import (
    extract_byte_ranges,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from starsift.llm.corpus import join_by_document, write_scratch_table
from starsift.llm.words import Words
from starsift.session import register_pickle_by_value
from starsift.storage.scratch import release

register_pickle_by_value(__name__)

SPAN_SCHEMA = "doc_id bigint, start bigint, end bigint"

_BYTE_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"

# Takes a batch's words and, per span, its document index and batch-relative start and end word offsets.
SpanReader = Callable[[Words, np.ndarray, np.ndarray, np.ndarray], pa.Array]


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans within each document."""
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", col("start") > prev_max_end)
        .withColumn("stretch", count_if("opens").over(window))
        .groupBy("doc_id", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("stretch")
    )


def read_text(
    words: Words, _: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the raw bytes of non-overlapping spans. This is the default `SpanReader`."""
    return extract_byte_ranges(
        words.data, words.starts[starts], words.ends[ends - 1]
    ).cast(pa.binary())


def excerpts(
    texts: DataFrame, spans: DataFrame, reader: SpanReader = read_text
) -> DataFrame:
    """Return all columns of the materialized `spans` table, plus the ``text`` extracted by `reader`."""
    fields = [
        "start",
        *(name for name in spans.columns if name not in ("doc_id", "start")),
    ]

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words, flat_spans = Words.of(batch["text"]), batch["spans"].flatten()
            doc_indices, starts, ends = _locate_spans(batch["spans"], words)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(doc_indices)}
                | {name: flat_spans.field(name) for name in fields}
                | {"text": reader(words, doc_indices, starts, ends)}
            )

    dtypes = dict(spans.dtypes)
    schema = ", ".join(f"{name} {dtypes[name]}" for name in ["doc_id", *fields])
    matched_docs, _ = join_by_document(
        texts, _group_spans_by_document(spans, fields), "doc_id"
    )
    return matched_docs.mapInArrow(extract_excerpts, f"{schema}, text binary")


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove already merged spans, returning ``doc_id, text, removed_words, removed_spans``.

    ``removed_spans`` holds byte offsets into the original text. Removal runs eagerly under the
    current session config, so reading the result needs no shuffle or Python worker.
    """

    def strip_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = Words.of(batch["text"])
            doc_indices, starts, ends = _locate_spans(batch["spans"], words)
            offsets = doc_indices.searchsorted(np.arange(len(batch) + 1))
            byte_ranges = words.locate(starts, ends - starts)[1:]
            removed_spans = pa.StructArray.from_arrays(byte_ranges, ["start", "end"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": _remove_byte_ranges(
                        words, words.starts[starts], words.ends[ends - 1], offsets
                    ),
                    "removed_words": np.diff(
                        lengths_to_offsets(ends - starts)[offsets]
                    ),
                    "removed_spans": pa.ListArray.from_arrays(offsets, removed_spans),
                }
            )

    spans_by_doc = _group_spans_by_document(spans, ["start", "end"])
    candidate_docs, unmatched_docs = join_by_document(
        texts, spans_by_doc, "doc_id", "left"
    )
    schema = f"doc_id bigint, text binary, removed_words bigint, removed_spans {_BYTE_SPANS_SCHEMA}"
    stripped_docs = write_scratch_table(candidate_docs.mapInArrow(strip_spans, schema))
    release(spans_by_doc)
    unchanged_docs = unmatched_docs.select(
        "doc_id", "text", lit(0), array().cast(_BYTE_SPANS_SCHEMA)
    )
    return stripped_docs.union(unchanged_docs).withColumn("text", expr("string(text)"))


def _group_spans_by_document(spans: DataFrame, fields: list[str]) -> DataFrame:
    sorted_spans = sort_array(collect_list(struct(*fields)))
    return write_scratch_table(spans.groupBy("doc_id").agg(sorted_spans.alias("spans")))


def _locate_spans(spans: pa.ListArray, words: Words) -> tuple[np.ndarray, ...]:
    doc_indices = pc.list_parent_indices(spans).to_numpy()
    flat_spans = spans.flatten()
    doc_offsets = words.offsets[doc_indices]
    return doc_indices, *(
        doc_offsets + flat_spans.field(name).to_numpy() for name in ("start", "end")
    )


def _remove_byte_ranges(
    words: Words, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Return the texts with the given byte ranges removed. `offsets` groups the ranges by text."""
    segment_starts = np.insert(ends, offsets[:-1], words.text_offsets[:-1])
    segment_ends = np.insert(starts, offsets[1:], words.text_offsets[1:])
    segments = extract_byte_ranges(words.data, segment_starts, segment_ends)
    segments_by_text = pa.LargeListArray.from_arrays(
        offsets + np.arange(len(offsets)), segments
    )
    return pc.binary_join(segments_by_text, pa.scalar(b"", pa.large_binary())).cast(
        pa.binary()
    )
