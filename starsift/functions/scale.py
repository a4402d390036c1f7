"""Column expressions for the rating scale, which runs from 0.5 to 5 in half-star steps."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, when

RATING_VALUES = tuple(step / 2 for step in range(1, 11))


def is_valid_rating(rating_col: str = "rating") -> Column:
    """Check whether a value is a valid rating; false for null and NaN."""
    return coalesce(col(rating_col).isin(*RATING_VALUES), lit(False))


def clip_rating(value_col: str) -> Column:
    """Clip a value to the rating range, preserving nulls."""
    column = col(value_col)
    lower = RATING_VALUES[0]
    upper = RATING_VALUES[-1]
    return when(column < lower, lower).when(column > upper, upper).otherwise(column)


def format_rating(rating_col: str = "rating") -> Column:
    """Format a rating as a string without a trailing ``.0``, e.g. ``4`` or ``3.5``."""
    return regexp_replace(col(rating_col).cast("string"), r"\.0\z", "")
