"""Predict each rating from earlier ratings only, to prevent data leakage.

The ratings are shuffled three times (by time, by movie and by user), adding running totals at each
step. A timeline too large for one task is split into time buckets (``era``), each offset by the
totals of the preceding buckets. A heavily skewed second gets its own bucket, whose rows are salted.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    try_divide,
    when,
)

from starsift.functions.scale import RATING_VALUES
from starsift.models.bias import DEFAULT_LAMBDA
from starsift.operators.joins import HotKeyDetector, lookup_join
from starsift.operators.ranking import compute_exclusive_prefix_sums
from starsift.storage.scratch import materialize

_RATING_SCALE_MIDPOINT = (RATING_VALUES[0] + RATING_VALUES[-1]) / 2
_TIME_BUCKETS_PER_PARTITION = 4


def predict_point_in_time(ratings: DataFrame, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Return the timestamped ratings with ``mu, movie_n, user_n, movie_estimate, prediction``.

    Each row uses only rows from strictly earlier seconds. The movie estimate is the movie's prior
    mean, shrunk towards the global prior mean ``mu``. The prediction adds the shrunk mean of the
    user's prior residuals, each relative to the movie estimate at the time of that rating.
    """
    dated_df = ratings.dropna(subset="ts")
    hot = HotKeyDetector(dated_df)
    rating = col("rating")
    dated_df = dated_df.withColumn(
        "era",
        _assign_time_buckets(dated_df, _TIME_BUCKETS_PER_PARTITION * hot.partitions()),
    )

    mu = coalesce(try_divide("past_total", "past_n"), lit(_RATING_SCALE_MIDPOINT))
    df = _add_prior_totals(dated_df, dated_df, None, rating, hot).select(
        *dated_df.columns, mu.alias("mu")
    )
    movie_estimate = (col("past_total") + lam * col("mu")) / (col("past_n") + lam)
    df = _add_prior_totals(df, dated_df, "movie_id", rating, hot).select(
        *df.columns,
        col("past_n").alias("movie_n"),
        movie_estimate.alias("movie_estimate"),
    )
    if hot.salts(["user_id"]):
        df = materialize(df)
    df = _add_prior_totals(df, df, "user_id", rating - col("movie_estimate"), hot)
    prediction = col("movie_estimate") + col("past_total") / (col("past_n") + lam)
    feature_cols = ("mu", "movie_n", col("past_n").alias("user_n"), "movie_estimate")
    return df.select(*ratings.columns, *feature_cols, prediction.alias("prediction"))


def _assign_time_buckets(df: DataFrame, n_buckets: int) -> Column:
    """Bucket timestamps by approximate quantile. Each boundary second gets its own odd bucket ID."""
    probabilities = expr(
        f"array({', '.join(f'{i} / {n_buckets}' for i in range(1, n_buckets))})"
    )
    quantiles = df.agg(percentile_approx("ts", probabilities, 10 * n_buckets)).first()[
        0
    ]
    boundaries = np.unique(np.array(quantiles or [], np.int64))

    @arrow_udf("int")
    def get_bucket_id(timestamps: pa.Array) -> pa.Array:
        left_idx, right_idx = (
            boundaries.searchsorted(timestamps.to_numpy(), side)
            for side in ("left", "right")
        )
        return pa.array(left_idx + right_idx, pa.int32())

    return get_bucket_id("ts")


def _add_prior_totals(
    df: DataFrame,
    source_df: DataFrame,
    key: str | None,
    value: Column,
    hot: HotKeyDetector,
) -> DataFrame:
    """Add ``past_n`` and ``past_total`` over earlier rows, per `key` or globally if it is None.

    `source_df` has the same keys, time buckets and values as `df`, but may be cheaper to read.
    """
    group_cols, is_bucketed = ([key], hot.is_hot(key)) if key else ([], lit(True))
    bucket = when(is_bucketed, col("era"))
    hash_salt = pmod(
        F.hash(spark_partition_id(), "user_id", "movie_id"), hot.partitions()
    )
    salt = when(bucket % 2 == 1, hash_salt).otherwise(0)
    df = df.withColumn("part", bucket.cast("bigint") * hot.partitions() + salt)
    running_window = Window.partitionBy(*group_cols, "part").orderBy("ts")
    same_second_window = running_window.rangeBetween(
        Window.currentRow, Window.currentRow
    )
    aggregates = {"past_n": count("*"), "past_total": F.sum(value)}
    df = df.repartition(hot.partitions(), *group_cols, "part").withColumns(
        {
            name: agg.over(running_window) - agg.over(same_second_window)
            for name, agg in aggregates.items()
        }
    )
    if key and not hot.salts(group_cols):
        return df

    bucket_aggs = (agg.alias(f"_{name}") for name, agg in aggregates.items())
    bucket_totals_df = materialize(
        source_df.filter(is_bucketed).groupBy(*group_cols, "era").agg(*bucket_aggs)
    )
    df = lookup_join(
        df,
        materialize(compute_exclusive_prefix_sums(bucket_totals_df, group_cols, "era")),
        [*group_cols, "era"],
    )
    return df.withColumns(
        {name: col(name) + coalesce(f"_{name}", lit(0)) for name in aggregates}
    )
