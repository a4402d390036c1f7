"""Build fitted-curve DataFrames in the output schema shared by all smoothers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

CURVE_POINTS = 80


def build_curve_df(
    spark: SparkSession,
    x: np.ndarray,
    fit: np.ndarray,
    se: np.ndarray,
    se_multiplier: float,
) -> DataFrame:
    """Return numbered curve points with a band of `se_multiplier` standard errors on each side."""
    columns = {
        "point_no": np.arange(1, len(x) + 1, dtype=np.int32),
        "x": x,
        "fit": fit,
        "se": se,
        "band_low": fit - se_multiplier * se,
        "band_high": fit + se_multiplier * se,
    }
    return spark.createDataFrame(pa.table(columns))


def build_empty_curve_df(spark: SparkSession) -> DataFrame:
    """Return an empty curve DataFrame, for when there is too little data to smooth."""
    empty = np.empty(0)
    return build_curve_df(spark, empty, empty, empty, 0.0)
