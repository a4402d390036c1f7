"""Top-k rankings and exact cumulative positions, without sorting a whole group in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from starsift.functions.statistics import sums
from starsift.operators.stacking import union_with_label
from starsift.storage.scratch import materialize

Order = Sequence[Column | str]


def top_k(df: DataFrame, order: Order, k: int, rank_col: str = "rank") -> DataFrame:
    """Return the first `k` rows by `order`, with a 1-based rank as the first column."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(row_number.alias(rank_col), "*")


def top_k_lists(df: DataFrame, orders: Mapping[str, Order], k: int) -> DataFrame:
    """Union the top `k` rows for each named ordering, labelled by a ``ranking`` column."""
    return union_with_label(
        "ranking", {name: top_k(df, order, k) for name, order in orders.items()}
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based ``rank``.

    Spark also applies the limit on the map side, so a huge group shuffles only `k` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def add_cumulative_position(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    weight: str | None = None,
    wanted: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Add ``before`` (weight of the group's preceding rows) and ``group_size`` (its total weight).

    Each row has weight 1 unless a `weight` column is given. `order` must have no ties within a
    group, and the `by` columns must not be null. Rows are range-partitioned; only the partition
    totals are accumulated across a group, and positions are computed within each partition.

    The optional predicate `wanted(start, end)` selects the position ranges to keep; partitions
    outside them are never sorted.
    """
    row_weight = col(weight) if weight else lit(1)
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order).withColumn("_slice", spark_partition_id())
    )
    group_window = Window.partitionBy(*by)
    offsets_df = (
        partitioned_df.groupBy(*by, "_slice")
        .agg(F.sum(row_weight).alias("_size"))
        .withColumn(
            "_start", F.sum("_size").over(group_window.orderBy("_slice")) - col("_size")
        )
        .withColumn("group_size", F.sum("_size").over(group_window))
    )
    if wanted:
        offsets_df = offsets_df.filter(
            wanted(col("_start"), col("_start") + col("_size"))
        )

    running_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    positioned_df = (
        partitioned_df.join(materialize(offsets_df), [*by, "_slice"])
        .withColumn(
            "before",
            col("_start") + F.sum(row_weight).over(running_window) - row_weight,
        )
        .drop("_slice", "_size", "_start")
    )
    return (
        positioned_df.filter(wanted(col("before"), col("before") + row_weight))
        if wanted
        else positioned_df
    )


def index_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Materialize the distinct values of `column`, each with a 0-based ``index``."""
    positioned_df = add_cumulative_position(df.select(column).distinct(), [], [column])
    return materialize(
        positioned_df.select(column, col("before").cast("int").alias("index"))
    )


def compute_exclusive_prefix_sums(
    df: DataFrame, by: Sequence[str], order: str
) -> DataFrame:
    """Replace every column except `by` and `order` with its sum over the group's preceding rows.

    `order` must have no ties within a group. As in `add_cumulative_position`, no single task has to
    hold a whole group.
    """
    value_cols = [name for name in df.columns if name not in (*by, order)]

    def sum_preceding(name: str, window: WindowSpec) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(name).over(preceding_window), lit(0))

    repartitioned_df = df.repartitionByRange(*by, order)
    partitioned_df = materialize(
        repartitioned_df.withColumn("_slice", spark_partition_id())
    )
    group_window = Window.partitionBy(*by).orderBy("_slice")
    offsets_df = (
        partitioned_df.groupBy(*by, "_slice")
        .agg(*sums(*value_cols))
        .select(
            *by,
            "_slice",
            *(
                sum_preceding(name, group_window).alias(f"_{name}")
                for name in value_cols
            ),
        )
    )
    partition_window = Window.partitionBy(*by, "_slice").orderBy(order)
    prefix_sums = (
        (col(f"_{name}") + sum_preceding(name, partition_window)).alias(name)
        for name in value_cols
    )
    return partitioned_df.join(materialize(offsets_df), [*by, "_slice"]).select(
        *by, order, *prefix_sums
    )
