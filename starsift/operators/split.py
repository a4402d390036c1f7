"""Train/validation split in which every validation user and movie also appears in training."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    when,
)

from starsift.operators.features import feature_table, with_catalogue, with_release_year
from starsift.operators.holdout import (
    DEFAULT_SEED,
    DEFAULT_SHARE,
    HoldoutSample,
    sample_stratified_holdout,
)
from starsift.operators.joins import HotKeyDetector, lookup_join
from starsift.operators.ranking import top_k
from starsift.operators.stacking import union_with_label
from starsift.storage.scratch import materialize


@dataclass(frozen=True)
class Split:
    """Training and validation DataFrames with the same schema."""

    train: DataFrame
    validation: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return both DataFrames keyed by split name."""
        return {"train": self.train, "validation": self.validation}

    def stacked(self) -> DataFrame:
        """Union both sets, labelling each row in a ``split`` column."""
        return union_with_label("split", self.tables())

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Split":
        """Apply the same transformation to both sets."""
        return Split(transform(self.train), transform(self.validation))

    def with_catalogue(self, movies: DataFrame | None) -> "Split":
        """Add title, genres and release year; if `movies` is None, use the existing columns."""
        if movies is None:
            return self.map(with_release_year)
        return self.map(lambda df: with_catalogue(df, movies))

    def feature_tables(self) -> "Split":
        """Convert both sets to feature tables. Catalogue columns must already be present."""
        return self.map(feature_table)

    def balance(self) -> DataFrame:
        """Return each set's row count and the ``validation_share`` per rating value."""
        counts = (
            count_if(col("split") == name).alias(f"n_{name}") for name in self.tables()
        )
        share = expr("n_validation / (n_train + n_validation)")
        return (
            self.stacked()
            .groupBy("rating")
            .agg(*counts)
            .withColumn("validation_share", share)
        )

    def preview(self, movies: DataFrame | None, n: int = 6) -> DataFrame:
        """Return the features of the first `n` rows of each set.

        Rows are ordered by user, movie, timestamp and rating, then by title and genres if present.
        """
        sort_columns = ["user_id", "movie_id", "ts", "rating", "title", "genres"]
        order = [
            asc_nulls_last(name) for name in sort_columns if name in self.train.columns
        ]
        first_rows = self.map(lambda df: top_k(df, order, n, "row_no"))
        return feature_table(
            first_rows.with_catalogue(movies).stacked(), "split", "row_no"
        )


def split_ratings(
    ratings: DataFrame, share: float = DEFAULT_SHARE, seed: int = DEFAULT_SEED
) -> Split:
    """Sample a stratified holdout, then move its cold-start rows back to the training set.

    Every input row ends up in exactly one of the two sets, with all its columns. Both sets read
    from materialized scratch tables, so they are cheap to reuse.
    """
    holdout = sample_stratified_holdout(ratings, share, seed)
    candidates = materialize(_flag_cold_start_rows(holdout))
    is_validation = col("held") & isnull("reason")
    return Split(
        train=holdout.rest.unionByName(
            candidates.filter(~is_validation).select(ratings.columns)
        ),
        validation=candidates.filter(is_validation).select(ratings.columns),
    )


def get_cold_start_rows(
    ratings: DataFrame, share: float = DEFAULT_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the holdout rows that `split_ratings` moves back to training, with a ``reason``."""
    flagged = _flag_cold_start_rows(sample_stratified_holdout(ratings, share, seed))
    return flagged.dropna(subset="reason").select(*ratings.columns, "reason")


def get_cold_start_reason(is_unseen_user: Column, is_unseen_movie: Column) -> Column:
    """Return unseen_user, unseen_movie or unseen_both, or null if the pair can be scored."""
    return (
        when(is_unseen_user & is_unseen_movie, "unseen_both")
        .when(is_unseen_user, "unseen_user")
        .when(is_unseen_movie, "unseen_movie")
    )


def _flag_cold_start_rows(holdout: HoldoutSample) -> DataFrame:
    """Add a ``reason`` to holdout candidates whose user or movie has only held-out rows."""
    flag_columns = {"movie_id": "cold_movie", "user_id": "cold_user"}
    grouped = holdout.flagged.groupingSets(
        [[key] for key in flag_columns], *flag_columns
    )
    cold_keys = materialize(
        grouped.agg(bool_and("held").alias("is_cold")).filter("is_cold")
    )
    df = holdout.front
    hot_keys = HotKeyDetector(holdout.front)
    for key, flag in flag_columns.items():
        df = lookup_join(
            df,
            cold_keys.selectExpr(key, f"is_cold AS {flag}").dropna(),
            key,
            hot=hot_keys,
        )
    reason = get_cold_start_reason(isnotnull("cold_user"), isnotnull("cold_movie"))
    return df.withColumn("reason", reason).drop("stratum", "cold_user", "cold_movie")
