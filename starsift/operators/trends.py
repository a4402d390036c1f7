"""Fit trend curves to group summaries. Groups are weighted equally, regardless of size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starsift.operators.loess import loess_trend
from starsift.operators.spline import fit_spline_trend

# Purely numeric titles parse to spurious release years below this threshold.
MIN_VALID_YEAR = 1000


def release_year_trend(year_summary: DataFrame) -> DataFrame:
    """Fit a LOESS trend of mean rating against release year."""
    valid_years = year_summary.filter(col("release_year") >= MIN_VALID_YEAR)
    return loess_trend(valid_years, "release_year", "mean_rating")


def activity_trend(summary: DataFrame) -> DataFrame:
    """Fit a spline trend of user or movie mean rating against rating count."""
    return fit_spline_trend(summary, "n", "mean_rating")
