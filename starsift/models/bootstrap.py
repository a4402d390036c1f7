"""Bootstrap confidence intervals for the RMSE of several models on the same ratings.

Uses the Poisson bootstrap: each row gets a Poisson(1) weight in each resample, which approximates
sampling with replacement without coordination between tasks. All resamples are aggregated in one
pass. Weights are seeded from a row hash, so they are deterministic across reruns and task retries.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    first,
    lag,
    lit,
    percentile,
    posexplode,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from starsift.functions.vectors import array_of
from starsift.operators.batches import sum_per_partition, to_matrix
from starsift.session import register_pickle_by_value

register_pickle_by_value(__name__)

_DRAW_BITS = 16
_DRAWS_PER_WORD = 64 // _DRAW_BITS
_ROWS_PER_STEP = 512


def rmse_intervals(
    scored_df: DataFrame,
    prediction_cols: Sequence[str],
    resamples: int = 500,
    confidence: float = 0.95,
    seed: int = 1,
) -> DataFrame:
    """Return each model's ``rmse`` and ``gain`` over the previous model, with confidence intervals.

    `scored_df` must contain ``user_id``, ``movie_id``, ``rating`` and one prediction column per
    model. Predictions must depend only on the (user, movie) pair. Models are numbered from 1 in
    ``model_no``, and all of them share the same resamples.
    """
    width = 1 + len(prediction_cols)
    terms = array_of(
        ["1D", *(f"min(pow(rating - {name}, 2))" for name in prediction_cols)]
    )
    key_cols = ("user_id", "movie_id", "rating")
    distinct_rows = (
        scored_df.groupBy(*key_cols)
        .agg(F.count("*").alias("copies"), terms.alias("terms"))
        .select(xxhash64(*key_cols, lit(seed)).alias("key"), "copies", "terms")
    )
    sample_totals = (
        sum_per_partition(
            distinct_rows,
            partial(_compute_weighted_sums, width=width, resamples=resamples),
        )
        .select(posexplode("sums").alias("cell", "value"))
        .groupBy(
            expr(f"cell div {width} AS sample"), expr(f"cell % {width} AS model_no")
        )
        .agg(F.sum("value").alias("total"))
    )

    # Sample 0 is the original data, and model 0 holds each sample's row count.
    sample_window = Window.partitionBy("sample").orderBy("model_no")
    rmse = sqrt(try_divide("total", first("total").over(sample_window)))
    errors = sample_totals.withColumn(
        "rmse", when(col("model_no") > 0, rmse)
    ).withColumn("gain", lag("rmse").over(sample_window) - col("rmse"))
    is_resample = col("sample") > 0
    tail_prob = (1 - confidence) / 2
    agg_exprs = []
    for name in ("rmse", "gain"):
        agg_exprs += [
            F.max(when(~is_resample, col(name))).alias(name),
            percentile(when(is_resample, col(name)), tail_prob).alias(f"{name}_low"),
            percentile(when(is_resample, col(name)), 1 - tail_prob).alias(
                f"{name}_high"
            ),
        ]
    models = scored_df.sparkSession.range(1, width, numPartitions=1).selectExpr(
        "int(id) AS model_no"
    )
    return models.join(errors.groupBy("model_no").agg(*agg_exprs), "model_no", "left")


def _compute_weighted_sums(
    batch: pa.RecordBatch, width: int, resamples: int
) -> np.ndarray:
    keys = batch["key"].to_numpy().view(np.uint64)
    row_counts = batch["copies"].to_numpy()
    terms = to_matrix(batch["terms"], width)
    poisson_table = _build_poisson_table()
    sums = np.zeros((resamples, width))
    for start in range(0, len(keys), _ROWS_PER_STEP):
        chunk = slice(start, start + _ROWS_PER_STEP)
        weights = poisson_table[_generate_random_bits(keys[chunk], resamples)]
        for row in np.flatnonzero(row_counts[chunk] > 1):
            rng = np.random.default_rng(keys[chunk][row])
            weights[row] = rng.poisson(row_counts[chunk][row], resamples)
        sums += weights.T @ terms[chunk]
    return np.vstack([row_counts @ terms, sums])


def _generate_random_bits(keys: np.ndarray, count: int) -> np.ndarray:
    """Generate `count` random 16-bit integers per key, using SplitMix64 seeded with the key."""
    steps = np.arange(1, math.ceil(count / _DRAWS_PER_WORD) + 1, dtype=np.uint64)
    words = keys[:, None] + steps * np.uint64(0x9E3779B97F4A7C15)
    words = (words ^ (words >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    words = (words ^ (words >> 27)) * np.uint64(0x94D049BB133111EB)
    return (words ^ (words >> 31)).view(np.uint16)[:, :count]


def _build_poisson_table() -> np.ndarray:
    """Build an inverse CDF lookup table that maps each 16-bit integer to a Poisson(1) draw."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    uniform = (np.arange(2**_DRAW_BITS) + 0.5) / 2**_DRAW_BITS
    return np.searchsorted(cdf, uniform).astype(float)
