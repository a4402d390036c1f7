"""Streaming aggregations over the rating feed: per movie, per sliding window and per session.

Each job upserts its updated rows into a table. None uses a watermark, because late events must
always be counted.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    floor,
    lag,
)

from starsift.functions.dates import utc_date
from starsift.functions.statistics import (
    mean_rating,
    moment_aggregates,
    summary_columns,
    sums,
)
from starsift.models.bias import DEFAULT_LAMBDA
from starsift.operators.ranking import top_k_per_group
from starsift.sources.feed import valid_events
from starsift.streaming.base import FeedJob
from starsift.streaming.table import IncrementalTable, keep_fullest

WINDOW_DAYS = 3
TOP_N_MOVIES = 10
SESSION_GAP_SECONDS = 1800


class _StreamingAggregateSink(FeedJob):
    """Upserts a streaming aggregation into a table with the given `schema`, keyed by `keys`."""

    schema: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.table = IncrementalTable(
            spark, f"{output_dir}/totals", self.schema, self.keys, keep_fullest
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.apply(batch_id, batch_df)


class MovieSummary(_StreamingAggregateSink):
    """Tracks each movie's rating count, mean, dispersion and regularized bias.

    The global mean changes with every event, so the bias is computed at read time.
    """

    schema = "movie_id bigint, n bigint, total double, squares double"
    keys = ("movie_id",)

    def updates(self, feed_df: DataFrame) -> DataFrame:
        return valid_events(feed_df).groupBy("movie_id").agg(*moment_aggregates())

    def result(self) -> DataFrame:
        stats_df = self.table.read()
        global_mean = stats_df.agg(F.sum("total") / F.sum("n")).scalar()
        movie_bias = (col("total") - col("n") * global_mean) / (
            col("n") + DEFAULT_LAMBDA
        )
        return stats_df.select(
            "movie_id", *summary_columns(), movie_bias.alias("b_movie")
        )


class TrendingMovies(_StreamingAggregateSink):
    """Ranks the most-rated movies in three-day UTC windows that slide by one day.

    State is kept per day rather than per window, which cuts its size to a third.
    """

    schema = "day date, movie_id bigint, n bigint, total double"
    keys = ("day", "movie_id")

    def updates(self, feed_df: DataFrame) -> DataFrame:
        daily_groups = valid_events(feed_df).groupBy(
            utc_date().alias("day"), "movie_id"
        )
        return daily_groups.agg(count("*").alias("n"), F.sum("rating").alias("total"))

    def result(self) -> DataFrame:
        window_starts = array(
            *(date_sub("day", offset) for offset in range(WINDOW_DAYS))
        )
        windowed_df = (
            self.table.read()
            .withColumn("window_start", explode(window_starts))
            .groupBy("window_start", "movie_id")
            .agg(*sums("n", "total"))
        )
        ranked_df = top_k_per_group(
            windowed_df, ["window_start"], [desc("n"), "movie_id"], TOP_N_MOVIES
        )
        return ranked_df.select("window_start", "rank", "movie_id", "n", mean_rating())


class RatingSessions(_StreamingAggregateSink):
    """Sessionizes each user's ratings, starting a new session after a gap of over 30 minutes.

    Events in the same 30-minute slot always belong to the same session, so the state is one row per
    user and slot, and a late event only updates or inserts one row. Slots are merged into sessions
    at read time; even a continuously active user has only 48 slots per day.
    """

    schema = "user_id bigint, slot bigint, start_ts bigint, end_ts bigint, n bigint, total double"
    keys = ("user_id", "slot")

    def updates(self, feed_df: DataFrame) -> DataFrame:
        slot = floor(col("ts") / SESSION_GAP_SECONDS).alias("slot")
        return (
            valid_events(feed_df)
            .groupBy("user_id", slot)
            .agg(
                F.min("ts").alias("start_ts"),
                F.max("ts").alias("end_ts"),
                count("*").alias("n"),
                F.sum("rating").alias("total"),
            )
        )

    def result(self) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy("slot")
        gap_seconds = col("start_ts") - lag("end_ts").over(user_window)
        return (
            self.table.read()
            .withColumn("after_break", gap_seconds > SESSION_GAP_SECONDS)
            .withColumn("session", count_if("after_break").over(user_window))
            .groupBy("user_id", "session")
            .agg(
                F.min("start_ts").alias("start_ts"),
                F.max("end_ts").alias("end_ts"),
                *sums("n", "total"),
            )
            .select("user_id", "start_ts", "end_ts", "n", mean_rating())
        )
