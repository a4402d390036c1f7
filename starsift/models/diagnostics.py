"""Error analysis and calibration diagnostics for the additive model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, floor, length

from starsift.functions.scale import clip_rating
from starsift.functions.statistics import rmse
from starsift.models.bias import DEFAULT_LAMBDA
from starsift.models.fitting import ModelConfig, fit_bias_grid
from starsift.operators.split import Split


def compute_errors_by_support(
    split: Split, movies: DataFrame, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Compare unregularized and regularized errors, bucketed by user and movie training counts."""
    grid = fit_bias_grid(
        split.train, [ModelConfig(0.0), ModelConfig(lam)], movies=movies
    )
    unregularized_pred, regularized_pred = map(expr, grid.slot_predictions())
    return (
        grid.attach(split.validation)
        .groupBy(
            _floor_to_power_of_ten("user_id_n").alias("user_band"),
            _floor_to_power_of_ten("movie_id_n").alias("movie_band"),
        )
        .agg(
            count("*").alias("n"),
            rmse(unregularized_pred).alias("rmse_plain"),
            rmse(regularized_pred).alias("rmse_shrunk"),
            avg(regularized_pred - col("rating")).alias("bias_shrunk"),
        )
    )


def _floor_to_power_of_ten(count_col: str) -> Column:
    """Round a count down to a power of ten. Uses the digit count, as a logarithm is inexact."""
    return F.pow(10, length(col(count_col).cast("string")) - 1).cast("bigint")


def compute_calibration(scored_df: DataFrame, bucket_width: float = 0.25) -> DataFrame:
    """Return the mean rating and the raw and clipped RMSE per ``bucket`` of ``prediction``."""
    bucket = floor(F.round("prediction", 9) / bucket_width) * bucket_width
    return scored_df.groupBy(bucket.alias("bucket")).agg(
        count("*").alias("n"),
        avg("prediction").alias("mean_prediction"),
        avg("rating").alias("mean_rating"),
        rmse(col("prediction")).alias("rmse"),
        rmse(clip_rating("prediction")).alias("rmse_clipped"),
    )
