"""Measure the skew in the distribution of ratings across users and movies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from starsift.functions.statistics import mean_rating, moment_aggregates, sums
from starsift.operators.ranking import add_cumulative_position
from starsift.operators.stacking import union_with_label


def compute_entity_activity(ratings: DataFrame) -> DataFrame:
    """Compute rating moments per user and per movie, keyed by ``dimension`` and ``entity_id``."""
    return union_with_label(
        "dimension",
        {
            key: ratings.groupBy(col(key).alias("entity_id")).agg(*moment_aggregates())
            for key in ("user_id", "movie_id")
        },
    )


def log_histograms(entities: DataFrame, bins: int = 20) -> DataFrame:
    """Build a histogram of ``n`` per ``dimension``, with equal-width bins on a log scale.

    Bins are centred on multiples of their width and closed on the right; empty bins between
    non-empty ones are included. The window processes one row per distinct count, and N ratings
    produce fewer than sqrt(2N) distinct counts.
    """
    dimension_window = Window.partitionBy("dimension")
    log_n, width = log10("n"), col("width")
    # Rounding keeps a count that lies exactly on an edge in the lower bin.
    bin_index = coalesce(
        ceil(F.round(try_divide(log_n, width) - 0.5, 11)), lit(0)
    ).cast("int")
    bin_counts = (
        entities.groupBy("dimension", "n")
        .agg(count("*").alias("entities"))
        .withColumn(
            "width",
            (F.max(log_n).over(dimension_window) - F.min(log_n).over(dimension_window))
            / (bins - 1),
        )
        .groupBy("dimension", "width", bin_index.alias("bin"))
        .agg(F.sum("entities").alias("entities"), F.min("n").alias("fewest"))
        .groupBy("dimension", "width")
        .agg(
            map_from_entries(collect_list(struct("bin", "entities"))).alias("entities"),
            sequence(F.min("bin"), F.max("bin")).alias("bins"),
            F.min("fewest").alias("fewest"),
        )
    )
    lower_edge, upper_edge = (
        when(width > 0, F.pow(10.0, (col("bin") + offset) * width)).otherwise(
            col("fewest")
        )
        for offset in (-0.5, 0.5)
    )
    return bin_counts.withColumn("bin", explode("bins")).select(
        "dimension",
        "bin",
        lower_edge.alias("lower_edge"),
        upper_edge.alias("upper_edge"),
        coalesce(try_element_at("entities", "bin"), lit(0)).alias("n"),
    )


def build_density_grid(
    entities: DataFrame, bins_per_doubling: int = 2, bins_per_star: int = 4
) -> DataFrame:
    """Bin the output of `compute_entity_activity` into a 2D histogram of count and mean rating.

    There are too many users and movies to plot individually. Each grid cell is keyed by its lower
    bounds, ``n_from`` for the count and ``mean_from`` for the mean, and holds ``n_keys`` entities.
    """
    count_bin = floor(F.round(log2("n") * bins_per_doubling, 12))
    n_from = ceil(F.pow(2.0, count_bin / bins_per_doubling)).alias("n_from")
    mean_from = floor(col("total") * bins_per_star / col("n")) / bins_per_star
    return entities.groupBy("dimension", n_from, mean_from.alias("mean_from")).agg(
        count("*").alias("n_keys"), F.sum("n").alias("n_ratings")
    )


def compute_activity_deciles(entities: DataFrame) -> DataFrame:
    """Aggregate `compute_entity_activity` output by ``dimension`` and decile, most active first."""
    dimension_window = Window.partitionBy("dimension")
    running_share = F.sum("n").over(dimension_window.orderBy("decile")) / F.sum(
        "n"
    ).over(dimension_window)
    return (
        add_cumulative_position(
            entities.drop("squares"), ["dimension"], [desc("n"), "entity_id"]
        )
        .groupBy(
            "dimension", expr("int(10 * before div group_size) + 1").alias("decile")
        )
        .agg(count("*").alias("n_keys"), *sums("n", "total"))
        .select("dimension", "decile", "n_keys", "n", mean_rating())
        .withColumn("running_share", running_share)
    )
