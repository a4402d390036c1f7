"""Expanding-window backtest: predict each year's ratings from a model fitted on all prior years.

All years are fitted together. Timestamps have at most ten digits, a range of 635 years, so
per-year arrays and windows stay small regardless of the number of ratings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    sqrt,
    struct,
    transform_values,
    try_divide,
    try_element_at,
    when,
)

from starsift.functions.dates import utc_year
from starsift.functions.statistics import sums
from starsift.models.bias import DEFAULT_LAMBDA
from starsift.operators.joins import HotKeyDetector, lookup_join
from starsift.storage.scratch import materialize


def backtest_by_year(ratings: DataFrame, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Return the RMSE per ``test_year`` of the movie and user bias model fitted on prior years.

    Only ratings whose user and movie both appear in prior years are scored. ``rmse_mean`` is the
    baseline RMSE from predicting the prior years' global mean for the same ratings.
    """
    dated_ratings = ratings.dropna(subset="ts").select(
        "user_id", "movie_id", "rating", utc_year().alias("year")
    )
    agg_exprs = (count("*").alias("n"), F.sum("rating").alias("total"))
    movie_year_stats = materialize(
        dated_ratings.groupBy("movie_id", "year").agg(*agg_exprs)
    )
    year_stats = materialize(_summarize_test_years(movie_year_stats))
    errors = _sum_squared_errors(
        dated_ratings,
        materialize(_compute_movie_baselines(movie_year_stats, year_stats, lam)),
        lam,
    )

    n_scored = coalesce("n_scored", lit(0))
    global_mean_sse = expr("squares - 2 * mean * total + n_scored * mean * mean")
    return year_stats.join(errors, "test_year", "left").select(
        "test_year",
        "n_train",
        "n_test",
        n_scored.alias("n_scored"),
        sqrt(F.abs("model_errors") / col("n_scored")).alias("rmse"),
        sqrt(F.abs(global_mean_sse) / col("n_scored")).alias("rmse_mean"),
    )


def _summarize_test_years(movie_year_stats: DataFrame) -> DataFrame:
    prior_years_window = Window.orderBy("year").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        movie_year_stats.groupBy("year")
        .agg(*sums("n", "total"))
        .select(
            col("year").alias("test_year"),
            coalesce(F.sum("n").over(prior_years_window), lit(0)).alias("n_train"),
            col("n").alias("n_test"),
            (
                F.sum("total").over(prior_years_window)
                / F.sum("n").over(prior_years_window)
            ).alias("mean"),
        )
    )


def _compute_movie_baselines(
    movie_year_stats: DataFrame, year_stats: DataFrame, lam: float
) -> DataFrame:
    """Per movie, map each year to the prior years' mean plus movie effect, or null if unseen."""
    mean_rows = year_stats.dropna(subset="mean").collect()
    mean_by_year = map_from_arrays(
        lit([row.test_year for row in mean_rows]).cast("array<int>"),
        lit([row.mean for row in mean_rows]).cast("array<double>"),
    )

    def compute_baseline(test_year, mean):
        def sum_prior_years(field: str):
            prior_entries = F.filter("history", lambda entry: entry.year < test_year)
            return aggregate(
                prior_entries, lit(0.0), lambda acc, entry: acc + entry[field]
            )

        regularized_mean = (sum_prior_years("total") + lam * mean) / (
            sum_prior_years("n") + lam
        )
        return when(col("first_year") < test_year, regularized_mean)

    return (
        movie_year_stats.groupBy("movie_id")
        .agg(
            collect_list(struct("year", "n", "total")).alias("history"),
            F.min("year").alias("first_year"),
        )
        .select(
            "movie_id", transform_values(mean_by_year, compute_baseline).alias("levels")
        )
    )


def _sum_squared_errors(
    dated_ratings: DataFrame, movie_baselines: DataFrame, lam: float
) -> DataFrame:
    """Return the moments of the scored ratings and the model's sum of squared errors per year.

    Each rating is exploded only to its own year and the later years in which its user was active.
    The user effect is applied to the aggregated sums, which avoids joining it back to the ratings.
    """
    hot_keys = HotKeyDetector(dated_ratings)
    active_years = dated_ratings.groupBy("user_id").agg(
        collect_set("year").alias("active_years")
    )
    residuals_df = (
        lookup_join(
            lookup_join(dated_ratings, movie_baselines, "movie_id", hot=hot_keys),
            active_years,
            "user_id",
            hot=hot_keys,
        )
        .withColumn("test_year", explode("active_years"))
        .filter("test_year >= year")
        .withColumn("gap", col("rating") - try_element_at("levels", "test_year"))
        .dropna(subset="gap")
    )
    is_train = col("year") < col("test_year")
    residual = col("gap")
    rating = col("rating")
    user_year_stats = residuals_df.groupBy("user_id", "test_year").agg(
        try_divide(F.sum(when(is_train, residual)), count_if(is_train) + lam).alias(
            "effect"
        ),
        count_if(~is_train).alias("n_scored"),
        F.sum(when(~is_train, residual)).alias("gaps"),
        F.sum(when(~is_train, residual * residual)).alias("squared_gaps"),
        F.sum(when(~is_train, rating)).alias("total"),
        F.sum(when(~is_train, rating * rating)).alias("squares"),
    )
    model_sse = expr("squared_gaps - 2 * effect * gaps + n_scored * effect * effect")
    return (
        user_year_stats.filter("effect IS NOT NULL AND n_scored > 0")
        .groupBy("test_year")
        .agg(
            *sums("n_scored", "total", "squares"),
            F.sum(model_sse).alias("model_errors")
        )
    )
