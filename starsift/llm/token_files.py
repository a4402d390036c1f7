"""Write and read a corpus as compressed token ids.

A directory contains ``part-*.tok`` files and a Parquet ``index`` with one row per block. Documents
are sorted by id across the files, in file name order. The index is written last and marks the
directory as complete.

A file is a sequence of independently decodable blocks, each containing whole documents. All
integers are little-endian::

    "TOK1" | body CRC-32 | body size | vocabulary size | document count | token id CRC-32
    document ids (64 bits each) | token count per document | token ids from `encode_ids`

The body is everything after the body size field.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64

from starsift.llm.arrays import to_binary_array, lengths_to_offsets, iter_chunk_ranges
from starsift.llm.corpus import select_texts_with_id, write_scratch_table
from starsift.llm.range_coder import decode_ids, encode_ids
from starsift.llm.tokens import END_ID, TokenEncoder
from starsift.session import register_pickle_by_value, get_shuffle_partitions
from starsift.storage.files import OwnedDirectory, qualify_path
from starsift.storage.scratch import release
from starsift.storage.task_files import creating, open_file, get_part_file_name

register_pickle_by_value(__name__)

BLOCK_TOKENS = 1 << 21

_MAGIC = b"TOK1"
_FRAME, _HEADER = "<4sII", "<III"
_BLOCK_INDEX_SCHEMA = (
    "file string, offset bigint, size bigint, first_doc_id bigint, last_doc_id bigint,"
    " start bigint, n_tokens bigint"
)

# Document ids, concatenated token ids, and each document's offset into the token ids.
DocumentBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    directory: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize documents and write them to a new directory in blocks of about `block_tokens`.

    `end_id` is appended to each document, so a null or empty text produces only `end_id`. Rows with
    a null id are dropped. Rows with duplicate ids are all written, in a deterministic order.
    """
    spark = docs.sparkSession
    encoder = TokenEncoder(spark, tokenizer_path)
    n_ids = max(encoder.n_ids, end_id + 1)
    directory = OwnedDirectory(spark, directory).path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = encoder.documents(batches, end_id)
        blocks = _regroup_into_blocks(
            ((b["doc_id"].to_numpy(), *ids) for b, *ids in encoded), block_tokens
        )
        if (first_block := next(blocks, None)) is not None:
            yield _write_file(directory, chain([first_block], blocks), n_ids)

    # Including the source partition id lets heavily duplicated rows be split across files.
    tiebreakers = {"version": xxhash64("text"), "origin": spark_partition_id()}
    partitioned = (
        select_texts_with_id(docs)
        .withColumns(tiebreakers)
        .repartitionByRange("doc_id", *tiebreakers)
    )
    blocks = write_scratch_table(
        partitioned.sortWithinPartitions("doc_id", *tiebreakers).mapInArrow(
            write_partition, _BLOCK_INDEX_SCHEMA
        )
    )
    preceding_tokens = F.sum("total").over(Window.orderBy("file")) - col("total")
    file_totals = blocks.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    joined = blocks.join(
        file_totals.select("file", preceding_tokens.alias("before")), "file"
    )
    index = joined.withColumn("start", expr("before + start")).drop("before")
    index.write.parquet(f"{directory}/index")
    release(blocks)


def read_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian unsigned
    32-bit integers. A corrupt block fails the job.
    """
    directory = qualify_path(spark, directory)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{directory}/{block['file']}") as file:
                content = file.read_at(block["size"], block["offset"])
            doc_ids, ids, offsets = unpack_block(
                content, f"{block['file']} at {block['offset']}"
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": block["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(ids, offsets),
                }
            )

    index = spark.read.schema(_BLOCK_INDEX_SCHEMA).parquet(f"{directory}/index")
    return index.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def pack_block(documents: DocumentBatch, n_ids: int) -> bytes:
    """Serialize a batch of documents as one block."""
    doc_ids, ids, offsets = documents
    body = b"".join(
        [
            struct.pack(_HEADER, n_ids, len(doc_ids), zlib.crc32(ids)),
            doc_ids.astype("<i8").tobytes(),
            np.diff(offsets).astype("<u4").tobytes(),
            encode_ids(ids, n_ids),
        ]
    )
    return struct.pack(_FRAME, _MAGIC, zlib.crc32(body), len(body)) + body


def unpack_block(block: bytes, place: str) -> DocumentBatch:
    """Deserialize a block, verifying the checksums of the stored bytes and the decoded ids."""
    body = block[struct.calcsize(_FRAME) :]
    if not block.startswith(struct.pack(_FRAME, _MAGIC, zlib.crc32(body), len(body))):
        raise ValueError(f"the block in {place} is damaged")
    n_ids, n_docs, checksum = struct.unpack_from(_HEADER, body)
    payload = body[struct.calcsize(_HEADER) :]
    offsets = lengths_to_offsets(
        np.frombuffer(payload, "<u4", n_docs, 8 * n_docs).astype(np.int64)
    )
    ids = decode_ids(payload[12 * n_docs :], int(offsets[-1]), n_ids)
    if zlib.crc32(ids) != checksum:
        raise ValueError(
            f"the block in {place} doesn't decode to the ids that were written"
        )
    return np.frombuffer(payload, "<i8", n_docs), ids, offsets


def _regroup_into_blocks(
    batches: Iterable[DocumentBatch], block_tokens: int
) -> Iterator[DocumentBatch]:
    """Regroup documents into blocks, each ending with the document that reaches `block_tokens`."""
    pending = None
    for doc_ids, ids, offsets in batches:
        if pending is not None:
            offsets = np.concatenate([pending[2][:-1], len(pending[1]) + offsets])
            doc_ids, ids = np.concatenate([pending[0], doc_ids]), np.concatenate(
                [pending[1], ids]
            )
        blocks = [
            (
                doc_ids[lo:hi],
                ids[offsets[lo] : offsets[hi]],
                offsets[lo : hi + 1] - offsets[lo],
            )
            for lo, hi in iter_chunk_ranges(offsets, block_tokens)
        ]
        yield from blocks[:-1]
        pending = blocks[-1]
    if pending is not None:
        yield pending


def _write_file(
    directory: str, blocks: Iterable[DocumentBatch], n_ids: int
) -> pa.RecordBatch:
    """Write this task's file and return its index rows, with ``start`` relative to the file."""
    file_name = get_part_file_name(".tok")
    index_rows = []
    byte_offset = 0
    token_offset = 0
    with creating(directory, file_name) as file:
        for documents in blocks:
            doc_ids, ids, _ = documents
            size = file.write(pack_block(documents, n_ids))
            index_rows.append(
                {
                    "file": file_name,
                    "offset": byte_offset,
                    "size": size,
                    "first_doc_id": doc_ids[0],
                    "last_doc_id": doc_ids[-1],
                    "start": token_offset,
                    "n_tokens": len(ids),
                }
            )
            byte_offset, token_offset = byte_offset + size, token_offset + len(ids)
    return pa.RecordBatch.from_pylist(index_rows)
