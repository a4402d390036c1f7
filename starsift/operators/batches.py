"""Convert array columns between Arrow and NumPy, and sum results across record batches."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

from starsift.session import register_pickle_by_value

register_pickle_by_value(__name__)


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sum_per_partition(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Sum `batch_fn` over each non-empty partition's batches, as one flattened ``sums`` row."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            total = batch_fn(batch) if total is None else total + batch_fn(batch)
        if total is not None:
            yield pa.record_batch({"sums": from_matrix(total.reshape(1, -1))})

    return df.mapInArrow(sum_batches, "sums array<double>")


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum a small per-batch matrix, such as a Gram matrix, over all batches and collect it."""
    partial_sums = sum_per_partition(df, batch_fn).select(
        posexplode("sums").alias("cell", "value")
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(math.prod(shape))
    result[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return result.reshape(shape)
