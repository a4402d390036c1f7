"""Aggregate expressions for summarising ratings and evaluating predictions.

Summary statistics are derived from three moments: count, sum and sum of squares. Moments are
additive across groups, so ratings can be pre-aggregated before a join or incrementally per batch.
Sums of half-star values are exact in double precision, so results are also independent of row
order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    rint,
    sqrt,
    try_divide,
    when,
)

MOMENT_COLUMNS = ("n", "total", "squares")


def moment_aggregates(value_col: str = "rating") -> list[Column]:
    """Return the aggregate expressions that produce `MOMENT_COLUMNS`."""
    column = col(value_col)
    return [
        count("*").alias("n"),
        F.sum(column).alias("total"),
        F.sum(column * column).alias("squares"),
    ]


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def mean_rating() -> Column:
    """Compute the mean from the moment columns."""
    return try_divide("total", "n").alias("mean_rating")


def sd_rating() -> Column:
    """Compute the sample standard deviation from the moment columns; null for a single rating."""
    sum_sq_dev = greatest(
        col("squares") - col("total") * try_divide("total", "n"), lit(0.0)
    )
    return sqrt(try_divide(sum_sq_dev, col("n") - 1)).alias("sd_rating")


def summary_columns() -> list[Column]:
    """Return the count, mean and standard deviation, derived from the moment columns."""
    return [col("n"), mean_rating(), sd_rating()]


def rmse(prediction: Column, label_col: str = "rating") -> Column:
    """Return an aggregate expression for the root mean squared error.

    The result is null if any prediction is null, so skipping hard rows can't improve the metric.
    """
    squared_error = F.pow(col(label_col) - prediction, 2)
    return when(count(squared_error) == count("*"), sqrt(avg(squared_error)))


def regularized_mean(value: Column, lam: float) -> Column:
    """Return an aggregate for the mean shrunk towards zero: ``sum / (count + lam)``."""
    return F.sum(value) / (count("*") + lam)


def checksum(*columns: Column | str) -> Column:
    """Return an order-independent checksum aggregate for detecting changed rows."""
    return F.sum(F.hash(*columns).cast("decimal(10, 0)")).alias("checksum")


def score_sort_key(score_col: str) -> Column:
    """Return a sort key with nine-decimal precision, so floating-point noise doesn't break ties."""
    return rint(col(score_col) * 1e9)
