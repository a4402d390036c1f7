"""Per-movie rating aggregates: the first pass of a fit, reusable across fits on the same ratings."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starsift.models.histories import FOLD_COLUMN
from starsift.operators.features import select_movie_attributes
from starsift.operators.joins import HotKeyDetector
from starsift.storage.scratch import materialize, totals


@dataclass(frozen=True)
class Tally:
    """A `ratings` DataFrame with its row count, `mean`, `hot` keys and per-movie aggregates.

    Each row of `movies` holds a movie's attributes, rating count ``n`` and rating sum ``total``.
    With cross-validation folds, ``n_<fold>``, ``total_<fold>`` and `fold_means` each exclude one
    fold, and are null where no rating remains.
    """

    ratings: DataFrame
    movies: DataFrame
    hot: HotKeyDetector
    n: int
    mean: float | None
    fold_means: Sequence[float | None]

    def fold_figures(self) -> list[str]:
        """Return the names of the out-of-fold aggregate columns in `movies`."""
        return [
            f"{name}_{fold}"
            for fold in range(len(self.fold_means))
            for name in ("n", "total")
        ]

    def movies_without(self, fold: int) -> DataFrame:
        """Return the per-movie aggregates with `fold` excluded from ``n`` and ``total``."""
        fold_cols = {name: col(f"{name}_{fold}") for name in ("n", "total")}
        return (
            self.movies.withColumns(fold_cols)
            .drop(*self.fold_figures())
            .filter("n IS NOT NULL")
        )

    def undivided(self) -> "Tally":
        """Return a copy without the out-of-fold aggregates, for fitting on all ratings."""
        return replace(
            self, movies=self.movies.drop(*self.fold_figures()), fold_means=()
        )


def aggregate_ratings_by_movie(
    ratings: DataFrame, movies: DataFrame | None, n_folds: int = 0
) -> Tally:
    """Aggregate ratings by movie for all folds in one pass, joining the catalogue if given."""
    agg_exprs = {"n": "count(*)", "total": "sum(rating)"}
    for fold in range(n_folds):
        agg_exprs[f"n_{fold}"] = f"sum(if({FOLD_COLUMN} != {fold}, 1, NULL))"
        agg_exprs[f"total_{fold}"] = f"sum(if({FOLD_COLUMN} != {fold}, rating, NULL))"
    per_movie = ratings.groupBy("movie_id")
    movie_stats = per_movie.agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    )
    if movies is not None:
        movie_stats = movie_stats.join(
            select_movie_attributes(movies), "movie_id", "left"
        )
    global_exprs = [f"sum({name})" for name in agg_exprs]
    movie_stats = materialize(movie_stats, noting=global_exprs)
    sums = totals(movie_stats, *global_exprs)
    mean, *fold_means = (
        total / n if n else None for n, total in zip(sums[::2], sums[1::2])
    )
    n_rows = sums[0] or 0
    # Each rating is training data for every fold but its own, so joins keyed by fold must detect
    # their hot keys separately.
    hot_keys = HotKeyDetector(
        ratings.drop(FOLD_COLUMN) if n_folds else ratings,
        {"movie_id": movie_stats},
        n_rows,
    )
    return Tally(ratings, movie_stats, hot_keys, n_rows, mean, fold_means)
