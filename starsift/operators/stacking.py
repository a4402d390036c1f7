"""Helpers for unioning DataFrames and creating them from scalar values."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(
    label_column: str, dfs: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union DataFrames, recording each one's mapping key in a leading `label_column`."""
    return union_all(
        df.select(lit(label).alias(label_column), "*") for label, df in dfs.items()
    )


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame for storing metadata alongside the tables it describes."""
    columns = (lit(value).alias(name) for name, value in values.items())
    return spark.range(1, numPartitions=1).select(*columns)
