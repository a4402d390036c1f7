"""Exact quantiles and column profiles for tables of any size."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    floor,
    get,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import NumericType

from starsift.operators.ranking import add_cumulative_position
from starsift.operators.stacking import union_all
from starsift.storage.scratch import materialize

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}


def compute_exact_quantiles(
    value_counts: DataFrame,
    group_cols: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact quantiles, with one row per group and one column per named probability.

    `value_counts` has one row per group and distinct non-null ``value``, with its frequency in
    ``n``. Quantile p of m values is linearly interpolated at position 1 + p(m - 1). Spark's
    ``percentile`` gives the same result, but holds all of a group's distinct values in one task's
    memory.
    """
    positions = {name: (col("group_size") - 1) * p for name, p in probabilities.items()}

    def contains_quantile(start: Column, end: Column) -> Column:
        return reduce(
            or_, ((start < pos + 1) & (end > floor(pos)) for pos in positions.values())
        )

    def interpolate(pos: Column) -> Column:
        lower = F.max(when(col("before") <= floor(pos), col("value")))
        upper = F.max(when(col("before") <= ceil(pos), col("value")))
        return lower + F.max(pos - floor(pos)) * (upper - lower)

    return (
        add_cumulative_position(
            value_counts, group_cols, ["value"], "n", contains_quantile
        )
        .groupBy(*group_cols)
        .agg(*(interpolate(pos).alias(name) for name, pos in positions.items()))
    )


def profile_tables(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Profile every column of every non-empty table.

    Reports each column's ``kind``, row count and null count, plus the min, max, mean and exact
    quartiles of numeric columns.
    """
    column_metadata, melted_dfs = [], []
    for name, table in tables.items():
        melted_dfs.append(_melt(table, first_column_no=len(column_metadata)))
        column_metadata += [
            (
                name,
                field.name,
                "number" if isinstance(field.dataType, NumericType) else "text",
            )
            for field in table.schema
        ]
    melted = union_all(melted_dfs)
    value_counts = materialize(
        melted.groupBy("column_no", "value").agg(count("*").alias("n"))
    )

    column_stats = value_counts.groupBy("column_no").agg(
        expr("sum(n) AS n_rows"),
        expr("sum(if(value IS NULL, n, 0)) AS n_null"),
        expr("min(value) AS min_value"),
        expr("sum(n * value) / sum(if(value IS NULL, NULL, n)) AS mean_value"),
        expr("max(value) AS max_value"),
    )
    quartiles = compute_exact_quantiles(value_counts.dropna(), ["column_no"], QUARTILES)
    profile = column_stats.join(quartiles, "column_no", "left")

    table_name, column_name, kind = (
        get(lit(list(x)), "column_no") for x in zip(*column_metadata)
    )
    numeric_stats = ("min_value", "q1", "median_value", "mean_value", "q3", "max_value")
    return profile.select(
        table_name.alias(label_col),
        column_name.alias("column_name"),
        kind.alias("kind"),
        "n_rows",
        "n_null",
        *(when(kind == "number", col(stat)).alias(stat) for stat in numeric_stats),
    )


def _melt(df: DataFrame, first_column_no: int) -> DataFrame:
    """Unpivot to one row per cell. Non-null text becomes zero, as only its presence matters."""
    value_cols = [
        (
            col(field.name).cast("double")
            if isinstance(field.dataType, NumericType)
            else when(col(field.name).isNotNull(), 0.0)
        )
        for field in df.schema
    ]
    melted = df.select(posexplode(array(*value_cols)).alias("column_no", "value"))
    return melted.withColumn("column_no", col("column_no") + first_column_no)
