"""Group narrow rows into blocks, shuffling them in a compressed columnar format.

Spark's row-based shuffle takes several times the space the same rows occupy in a table. Here, the
rows that a task sends to a block are serialized together as a Parquet payload, which is shuffled
in the binary ``parcel`` column.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    explode,
    get,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starsift.functions.vectors import array_of
from starsift.operators.blocks import find_partition_labels
from starsift.operators.joins import (
    HotKeyDetector,
    can_broadcast,
    lookup_join,
    compute_salt_hash,
)
from starsift.session import register_pickle_by_value

register_pickle_by_value(__name__)

_BLOCK, _NEXT_BLOCK = "_block", "_next_block"
_PARCELS = f"{_BLOCK} int, parcel binary"
_PARCEL_SCHEMA = pa.schema({_BLOCK: pa.int32(), "parcel": pa.binary()})
_ROWS_PER_STEP = 1_500_000

# One pass over a block: the columns to deserialize (None for all) and the transform to apply.
Turn = tuple[Sequence[str] | None, Callable[[pa.Table], pa.Table]]


def join_and_group_into_blocks(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    by: str,
    hot: HotKeyDetector,
    turns: int = 1,
) -> GroupedData:
    """Replace the join key `on` with its single `lookup_df` row, and group into blocks on `by`.

    All rows of a key go to the same block, except that hot keys are spread across all blocks.
    `turns` is the number of `apply_to_blocks` passes that `lookup_df` has columns for; with more
    passes, fewer rows are serialized at a time.
    """
    labels = find_partition_labels(df.sparkSession, hot.partitions())
    n_blocks = len(labels)
    value_cols = [name for name in lookup_df.columns if name != on]

    def hash_to_block(key: str) -> Column:
        return pmod(xxhash64(key), n_blocks).cast("int")

    def assign_block(key: str) -> Column:
        return when(hot.is_hot(key), pmod(compute_salt_hash(df), n_blocks)).otherwise(
            hash_to_block(key)
        )

    def group_by_block(assigned_df: DataFrame) -> GroupedData:
        labelled_df = assigned_df.withColumn(
            _BLOCK, get(array_of(map(str, labels)), _BLOCK)
        )
        return labelled_df.repartition(n_blocks, _BLOCK).groupBy(_BLOCK)

    def join_and_reserialize(payloads: pa.Table, lookup_table: pa.Table) -> pa.Table:
        def iter_joined_batches() -> Iterator[pa.RecordBatch]:
            for chunk in _steps(_deserialize_batches(payloads), turns):
                indices = pc.index_in(
                    chunk[on], lookup_table[on].combine_chunks(), skip_nulls=True
                )
                for name in value_cols:
                    chunk = chunk.append_column(name, lookup_table[name].take(indices))
                yield from chunk.drop_columns(on).rename_columns(
                    {_NEXT_BLOCK: _BLOCK}
                ).to_batches()

        return pa.Table.from_batches(
            _serialize_blocks(iter_joined_batches(), value_cols[:2], turns),
            _PARCEL_SCHEMA,
        )

    if can_broadcast(lookup_df):
        assigned_df = lookup_join(
            df.withColumn(_BLOCK, assign_block(by)), lookup_df, on
        ).drop(on)
        payloads_df = assigned_df.mapInArrow(
            partial(_serialize_blocks, order=value_cols[:2], turns=turns), _PARCELS
        )
    else:
        assigned_df = df.withColumns(
            {_BLOCK: assign_block(on), _NEXT_BLOCK: assign_block(by)}
        )
        payloads_df = assigned_df.mapInArrow(
            partial(_serialize_blocks, order=[on]), _PARCELS
        )
        all_blocks = sequence(lit(0), lit(n_blocks - 1))
        target_blocks = when(hot.is_hot(on), all_blocks).otherwise(
            array(hash_to_block(on))
        )
        replicated_df = lookup_df.withColumn(_BLOCK, explode(target_blocks))
        payloads_df = (
            group_by_block(payloads_df)
            .cogroup(group_by_block(replicated_df))
            .applyInArrow(join_and_reserialize, _PARCELS)
        )
    return group_by_block(payloads_df)


def apply_to_blocks(
    blocks: GroupedData, turns: Sequence[Turn], schema: str
) -> DataFrame:
    """Run each pass in `turns` on each block of `join_and_group_into_blocks`; union the results."""

    def process_block(payloads: pa.Table) -> pa.Table:
        results = [
            transform(
                pa.Table.from_batches(
                    _deserialize_batches(payloads, columns)
                ).combine_chunks()
            )
            for columns, transform in turns
        ]
        return pa.concat_tables(results)

    return blocks.applyInArrow(process_block, schema)


def _steps(batches: Iterable[pa.RecordBatch], turns: int) -> Iterator[pa.Table]:
    buffered, n_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        if (n_rows := n_rows + len(batch)) * turns >= _ROWS_PER_STEP:
            yield pa.Table.from_batches(buffered)
            buffered, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffered)


def _serialize_blocks(
    batches: Iterable[pa.RecordBatch], order: Sequence[str], turns: int = 1
) -> Iterator[pa.RecordBatch]:
    """Serialize one payload per chunk and block. `order` is only used to cluster equal values."""
    for chunk in _steps(batches, turns):
        chunk = chunk.combine_chunks().sort_by(
            [(name, "ascending") for name in (_BLOCK, *order)]
        )
        block_ids, starts = np.unique(chunk[_BLOCK].to_numpy(), return_index=True)
        table, ends = chunk.drop_columns(_BLOCK), [*starts[1:], len(chunk)]
        payloads = [
            _to_parquet_bytes(table[start:end], order[0])
            for start, end in zip(starts, ends)
        ]
        yield pa.record_batch([block_ids, payloads], schema=_PARCEL_SCHEMA)


def _to_parquet_bytes(table: pa.Table, sorted_by: str) -> bytes:
    encodings = {
        field.name: (
            "DELTA_BINARY_PACKED" if field.name == sorted_by else "BYTE_STREAM_SPLIT"
        )
        for field in table.schema
        if pa.types.is_int64(field.type)
    }
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        column_encoding=encodings,
        use_dictionary=[name for name in table.column_names if name not in encodings],
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_batches(
    payloads: pa.Table, columns: Sequence[str] | None = None
) -> Iterator[pa.RecordBatch]:
    for payload in payloads["parcel"]:
        table = pq.ParquetFile(pa.BufferReader(payload.as_buffer())).read(
            columns, use_threads=False
        )
        yield from table.to_batches()
