"""Streaming jobs that maintain row-level rating tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last, isnull, lit

from starsift.operators.features import feature_table, with_catalogue
from starsift.operators.ranking import top_k_per_group
from starsift.sources.feed import EVENT_COLUMNS, distinct_events, rejection_reason
from starsift.storage.scratch import materialize
from starsift.streaming.base import FeedJob
from starsift.streaming.table import IncrementalTable

_RATING_KEY_COLUMNS = ("user_id", "movie_id")
_RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double"


class RatingIngest(FeedJob):
    """Appends valid events to a feature table and invalid events to a quarantine table."""

    def __init__(self, spark: SparkSession, output_dir: str, movies: DataFrame):
        super().__init__(spark, output_dir)
        self.movies = movies
        self.features = IncrementalTable(
            spark,
            f"{output_dir}/features",
            f"event_id bigint, {_RATING_SCHEMA}, title string, genres string,"
            " rating_year int, rating_month int, release_year int",
        )
        self.rejected = IncrementalTable(
            spark,
            f"{output_dir}/rejected",
            f"event_id bigint, {_RATING_SCHEMA}, ts bigint, reason string",
        )

    def updates(self, feed_df: DataFrame) -> DataFrame:
        return distinct_events(feed_df).withColumn("reason", rejection_reason())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df = materialize(batch_df)
        valid_df = with_catalogue(events_df.filter(isnull("reason")), self.movies)
        self.features.apply(batch_id, feature_table(valid_df, "event_id"))
        self.rejected.apply(batch_id, events_df.dropna(subset="reason"))

    def result(self) -> DataFrame:
        return self.features.read()


class CurrentRatings(FeedJob):
    """Maintains the latest rating per user and movie, seeded from the rating history.

    The latest record per key is a maximum, so it is unaffected by duplicates and arrival order.
    The streaming query can therefore be stateless.
    """

    def __init__(self, spark: SparkSession, output_dir: str, ratings: DataFrame):
        super().__init__(spark, output_dir)
        schema = f"{_RATING_SCHEMA}, ts bigint, event_id bigint"
        self.table = IncrementalTable(
            spark,
            f"{output_dir}/ratings",
            schema,
            _RATING_KEY_COLUMNS,
            _get_latest_records,
        )
        if not self.table.exists():
            history_df = ratings.withColumn("event_id", lit(None).cast("bigint"))
            self.table.initialise(_get_latest_records(history_df, _RATING_KEY_COLUMNS))

    def updates(self, feed_df: DataFrame) -> DataFrame:
        return feed_df.filter(rejection_reason().isNull()).select(*EVENT_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.apply(batch_id, _get_latest_records(batch_df, _RATING_KEY_COLUMNS))

    def result(self) -> DataFrame:
        return self.table.read()


def _get_latest_records(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest record per key, breaking ties by highest event id, then highest rating.

    Nulls sort last.
    """
    order_by = [desc_nulls_last(name) for name in ("ts", "event_id", "rating")]
    return top_k_per_group(rows, keys, order_by, 1).drop("rank")
