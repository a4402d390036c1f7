"""Pack tokenised documents into training sequences, splitting only those that don't fit in one."""

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from starsift.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    expand_ranges,
    to_bytes,
)
from starsift.llm.bins import pack_bins
from starsift.llm.corpus import with_row_position, write_scratch_table, encode_utf8
from starsift.llm.sieve import build_bloom_predicate
from starsift.llm.tokens import END_ID, ID_DTYPE, TokenEncoder
from starsift.session import register_pickle_by_value, get_shuffle_partitions
from starsift.storage.scratch import release

register_pickle_by_value(__name__)

SEQUENCE_TOKENS = 2048
# Each pool leaves about one underfilled sequence, out of well over a thousand for typical documents.
POOL_DOCUMENTS = 4096

_POOL_BYTES = 16 << 20
# Duplicates of a row are distributed across tasks in chunks of this size.
_ROWS_PER_CHUNK = 1024
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    pool_documents: int = POOL_DOCUMENTS,
    keep_order: bool = False,
) -> DataFrame:
    """Return ``doc_id, piece, start, length, ids, sequence_id, offset`` for each packed piece.

    A document is encoded as its token ids followed by `end_id`, so a null or empty text yields only
    `end_id`. A document longer than `capacity` is split into pieces of that length plus a
    remainder. ``start`` is the piece's token offset in its document, ``offset`` is its token offset
    in its sequence, and ``ids`` holds its tokens as little-endian unsigned 32-bit integers.

    Pieces are hash-partitioned into pools of about `pool_documents`, and each pool is packed by one
    call to `pack_bins`. Every row is packed, including duplicates and rows with a null id, and
    duplicates are spread uniformly across pools. The result doesn't depend on input partitioning.

    With `keep_order`, pools are instead consecutive rows in stored order (see `with_row_position`),
    and sequences are ordered by the position of their longest piece. A prefix of the sequences then
    corresponds roughly to a prefix of the rows.
    """
    if min(capacity, pool_documents) < 1:
        raise ValueError("sequences and pools must have room for at least one item")
    columns = col("doc_id").cast("bigint"), encode_utf8("text").alias("text")
    n_docs, total_bytes = docs.agg(
        count("*"), F.sum(length(encode_utf8("text")))
    ).first()
    n_pools = math.ceil(
        max(1, n_docs / pool_documents, (total_bytes or 0) / _POOL_BYTES)
    )
    if keep_order:
        texts = with_row_position(docs, *columns).withColumnRenamed("position", "draw")
        sort_key = col("draw")
        pool_id = expr(f"draw DIV {max(1, math.ceil(n_docs / n_pools))}")
    else:
        texts = _with_shuffle_key(docs.select(*columns))
        sort_key = xxhash64("draw", "piece")
        pool_id = pmod("draw", lit(n_pools))
    encoder = TokenEncoder(docs.sparkSession, tokenizer_path)
    # Use the narrowest dtype that fits the vocabulary to reduce shuffle size.
    narrow_dtype = np.min_scalar_type(max(encoder.n_ids - 1, end_id))

    def tokenise_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, offsets in encoder.documents(batches, end_id):
            yield _split_into_pieces(
                batch, token_ids.astype(narrow_dtype), offsets, capacity
            )

    def pack_group(key: tuple[pa.Scalar], pieces: pa.Table) -> pa.Table:
        return _widen_ids(_pack_pool(key[0].as_py(), pieces, capacity), narrow_dtype)

    return (
        texts.mapInArrow(tokenise_and_split, f"{_PIECE_SCHEMA}, draw bigint")
        .withColumn("draw", sort_key)
        .withColumn("pool", pool_id)
        .groupBy("pool")
        .applyInArrow(pack_group, f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return each sequence's ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    The result is sorted by ``sequence_id``. `pieces` is read twice, so materialise it first.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.repartitionByRange("sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .sortWithinPartitions("sequence_id")
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _with_shuffle_key(texts: DataFrame) -> DataFrame:
    """Add ``draw``, a hash of each row's id, text and occurrence number among identical rows.

    Only rows whose id may be duplicated are shuffled. They are counted and then regenerated,
    because numbering them within each task would make the result depend on partitioning.
    """
    duplicate_ids = write_scratch_table(
        texts.groupBy("doc_id").count().filter("count > 1")
    )
    maybe_duplicate = build_bloom_predicate(duplicate_ids, "doc_id")
    release(duplicate_ids)
    numbered_duplicates = (
        texts.filter(maybe_duplicate)
        .groupBy("doc_id", "text")
        .count()
        .withColumn("lot", expr(f"explode(sequence(1L, count, {_ROWS_PER_CHUNK}L))"))
        .repartition(
            get_shuffle_partitions(texts.sparkSession), "doc_id", "text", "lot"
        )
        .withColumn(
            "copy",
            expr(f"explode(sequence(lot, least(lot + {_ROWS_PER_CHUNK - 1}, count)))"),
        )
        .select("doc_id", "text", "copy")
    )
    numbered = (
        texts.filter(~maybe_duplicate)
        .withColumn("copy", lit(1).cast("bigint"))
        .union(numbered_duplicates)
    )
    return numbered.select(
        "doc_id", "text", xxhash64("doc_id", "text", "copy").alias("draw")
    )


def _split_into_pieces(
    batch: pa.RecordBatch, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-np.diff(offsets) // capacity)
    row_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_offsets = np.append(
        offsets[row_indices] + piece_indices * capacity, len(token_ids)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(piece_offsets),
            "ids": to_binary_array(token_ids, piece_offsets),
            "draw": batch["draw"].take(row_indices),
        }
    )


def _widen_ids(pieces: pa.Table, narrow_dtype: np.dtype) -> pa.Table:
    data, offsets = to_bytes(pieces["ids"])
    token_ids = to_binary_array(
        data.view(narrow_dtype).astype(ID_DTYPE), offsets // narrow_dtype.itemsize
    )
    return pieces.set_column(pieces.column_names.index("ids"), "ids", token_ids)


def _pack_pool(pool_id: int, pieces: pa.Table, capacity: int) -> pa.Table:
    sort_order = np.lexsort([pieces["piece"].to_numpy(), pieces["draw"].to_numpy()])
    lengths = pieces["length"].to_numpy()
    sizes = lengths[sort_order].tolist()
    bins = sorted(
        pack_bins(sizes, capacity), key=lambda items: max(items, key=sizes.__getitem__)
    )
    piece_counts = np.array([len(items) for items in bins])
    packed_order = sort_order[list(chain.from_iterable(bins))]
    starts = lengths_to_offsets(lengths[packed_order])[:-1]
    return (
        pieces.drop_columns(["draw", "pool"])
        .take(packed_order)
        .append_column(
            "sequence_id", [(pool_id << 32) + np.arange(len(bins)).repeat(piece_counts)]
        )
        .append_column(
            "offset",
            [
                starts
                - starts[lengths_to_offsets(piece_counts)[:-1]].repeat(piece_counts)
            ],
        )
    )
