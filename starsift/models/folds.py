"""Build and aggregate cross-validation folds without a separate pass over the ratings per fold."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

from starsift.models.bias import ENTITY_FACTORS
from starsift.models.histories import (
    FOLD_COLUMN,
    HOLDOUT_FLAG_COLUMN,
    UserHistoryAggregator,
    get_fold_column_mapping,
)
from starsift.models.tally import Tally, aggregate_ratings_by_movie
from starsift.operators.parcels import Turn, join_and_group_into_blocks, apply_to_blocks
from starsift.operators.split import Split


@dataclass(frozen=True)
class CrossValidationFolds(Split):
    """Multiple train/validation splits keyed by ``fold``. The `tally` has each rating only once."""

    tally: Tally


def build_folds(
    ratings: DataFrame, movies: DataFrame | None, count: int
) -> CrossValidationFolds:
    """Build a split for each ``fold`` from 0 to `count` - 1. Higher folds are never held out."""
    ratings = ratings.withColumn(FOLD_COLUMN, col(FOLD_COLUMN).cast("int"))
    other_folds = expr(
        f"explode(array_remove(sequence(0, {count - 1}), {FOLD_COLUMN}))"
    )
    train_df = ratings.withColumn(FOLD_COLUMN, other_folds)
    validation_df = ratings.filter(col(FOLD_COLUMN) < count)
    return CrossValidationFolds(
        train_df, validation_df, aggregate_ratings_by_movie(ratings, movies, count)
    )


def aggregate_by_fold(
    tally: Tally,
    lambdas: Sequence[tuple[float, float]],
    attributes: Sequence[str],
    busy: Sequence[Row],
) -> tuple[DataFrame, DataFrame]:
    """Return every fold's `UserHistoryAggregator` output, first without and then with user rows.

    Each rating is shuffled once, along with its movie's statistics for all folds. Each block of
    users is then unpacked and aggregated one fold at a time.
    """
    folds = range(len(tally.fold_means))
    rating_attrs = [name for name in attributes if name in tally.ratings.columns]
    holdout_flags = (
        (col(FOLD_COLUMN) == fold).alias(f"{HOLDOUT_FLAG_COLUMN}_{fold}")
        for fold in folds
    )
    ratings_df = tally.ratings.select(
        *ENTITY_FACTORS, "rating", *rating_attrs, *holdout_flags
    )
    movies_df = tally.movies.select(
        "movie_id",
        *(col(name).alias(f"movie_id_{name}") for name in tally.fold_figures()),
        *(name for name in attributes if name not in rating_attrs),
    )
    blocks = join_and_group_into_blocks(
        ratings_df, movies_df, "movie_id", "user_id", tally.hot, len(folds)
    )
    dtypes = dict(
        ratings_df.dtypes
        + movies_df.withColumnsRenamed(get_fold_column_mapping(0)).dtypes
    )
    schema = f"{FOLD_COLUMN} int, {UserHistoryAggregator.schema(dtypes, attributes)}"

    def build_fold_step(fold: int, with_users: bool) -> Turn:
        aggregate_block = partial(
            UserHistoryAggregator(
                tally.fold_means[fold] or 0.0, lambdas, with_users
            ).of_fold,
            fold=fold,
            attributes=attributes,
            busy={row.user_id: row.effects for row in busy if row[FOLD_COLUMN] == fold},
        )
        return [
            "user_id",
            "rating",
            *get_fold_column_mapping(fold),
            *attributes,
        ], aggregate_block

    def aggregate_folds(with_users: bool) -> DataFrame:
        return apply_to_blocks(
            blocks, [build_fold_step(fold, with_users) for fold in folds], schema
        )

    return aggregate_folds(with_users=False), aggregate_folds(with_users=True)
