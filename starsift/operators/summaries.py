"""Per-group rating counts, means and standard deviations, plus derived rankings and totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    row_number,
    try_divide,
)

from starsift.functions.catalogue import split_genres
from starsift.functions.dates import utc_month, utc_year
from starsift.functions.scale import format_rating
from starsift.functions.statistics import (
    MOMENT_COLUMNS,
    moment_aggregates,
    summary_columns,
    sums,
)
from starsift.operators.features import select_movie_attributes
from starsift.operators.joins import HotKeyDetector, repartition_with_salt, lookup_join
from starsift.operators.ranking import top_k_lists
from starsift.operators.stacking import union_with_label
from starsift.storage.scratch import materialize

DEFAULT_TOP_K = 10


def summarize_by_key(
    ratings: DataFrame, key: str, movies: DataFrame | None = None
) -> DataFrame:
    """Compute ``n``, ``mean_rating`` and ``sd_rating`` per `key`; nulls form their own group.

    If `movies` is given, `key` may also be ``release_year`` or the unsplit ``genres`` string.
    Ratings are then pre-aggregated per movie to avoid a skewed join.
    """
    if movies is None or key in ratings.columns:
        moments = ratings.groupBy(key).agg(*moment_aggregates())
    else:
        moments = (
            _compute_movie_moments(ratings, movies)
            .groupBy(key)
            .agg(*sums(*MOMENT_COLUMNS))
        )
    return moments.select(key, *summary_columns())


def build_movie_summaries(
    ratings: DataFrame, movies: DataFrame
) -> dict[str, DataFrame]:
    """Compute `summarize_by_key` results by movie, release year and genres in one ratings scan."""
    movie_moments = materialize(_compute_movie_moments(ratings, movies))
    moments_by_key = {"movie_id": movie_moments}
    for key in ("release_year", "genres"):
        moments_by_key[key] = movie_moments.groupBy(key).agg(*sums(*MOMENT_COLUMNS))
    return {
        key: df.select(key, *summary_columns()) for key, df in moments_by_key.items()
    }


def _compute_movie_moments(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    movie_moments = ratings.groupBy("movie_id").agg(*moment_aggregates())
    return movie_moments.join(select_movie_attributes(movies), "movie_id", "left")


def build_year_series(year_summary: DataFrame) -> DataFrame:
    """Number the rows of a release-year summary in chronological order.

    The unpartitioned window stays small because years are parsed from four characters.
    """
    series_no = row_number().over(Window.orderBy(asc_nulls_last("release_year")))
    return year_summary.select(
        "release_year", series_no.alias("series_no"), "n", "mean_rating", "sd_rating"
    )


def count_rating_values(ratings: DataFrame) -> DataFrame:
    """Count occurrences of the ten rating values, ranked by value and by ascending frequency."""
    return (
        ratings.groupBy("rating")
        .agg(count("*").alias("n"))
        .select(
            "rating",
            format_rating().alias("label"),
            row_number().over(Window.orderBy("rating")).alias("level"),
            "n",
            row_number().over(Window.orderBy("n", "rating")).alias("frequency_rank"),
        )
    )


def overview(user_summary: DataFrame, movie_summary: DataFrame) -> DataFrame:
    """Return a single row with rating, user and movie counts and the overall averages."""
    combined = movie_summary.unionByName(
        user_summary.select("user_id"), allowMissingColumns=True
    )
    totals = combined.selectExpr(
        "coalesce(sum(n), 0) AS n",
        "count(user_id) AS n_users",
        "count(movie_id) AS n_movies",
        "sum(n * mean_rating) / sum(n) AS mean_rating",
    )
    return totals.withColumns(
        {
            "ratings_per_user": try_divide("n", "n_users"),
            "ratings_per_movie": try_divide("n", "n_movies"),
        }
    )


def activity_lists(summary: DataFrame, key: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top and bottom `k` groups by rating count, breaking ties by ascending key."""
    return top_k_lists(summary, {"most": [desc("n"), key], "least": ["n", key]}, k)


def genre_lists(genre_summary: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top and bottom `k` genre strings by count and by mean, with no minimum count."""
    sort_keys = {
        "most_rated": desc("n"),
        "least_rated": asc("n"),
        "best": desc("mean_rating"),
        "worst": asc("mean_rating"),
    }
    orders = {
        name: [sort_key, asc_nulls_last("genres")]
        for name, sort_key in sort_keys.items()
    }
    return top_k_lists(genre_summary, orders, k)


def union_summaries(summaries: dict[str, DataFrame]) -> DataFrame:
    """Union summaries into one table keyed by ``dimension`` and a string ``group_key``."""

    def with_string_key(summary: DataFrame, key: str) -> DataFrame:
        group_key = format_rating() if key == "rating" else col(key).cast("string")
        return summary.select(
            group_key.alias("group_key"), "n", "mean_rating", "sd_rating"
        )

    return union_with_label(
        "dimension", {key: with_string_key(df, key) for key, df in summaries.items()}
    )


def compute_monthly_trend(ratings: DataFrame) -> DataFrame:
    """Compute rating volume, mean rating, active users and new users per UTC month.

    Ratings without a timestamp are dropped. Timestamps have at most ten digits, so both windows
    cover fewer than 8,000 months, regardless of how active a user is.
    """
    month_keys = ["rating_year", "rating_month"]
    is_first_month = (
        row_number().over(Window.partitionBy("user_id").orderBy(*month_keys)) == 1
    )
    return (
        ratings.dropna(subset="ts")
        .groupBy(
            "user_id",
            utc_year().alias("rating_year"),
            utc_month().alias("rating_month"),
        )
        .agg(*moment_aggregates())
        .withColumn("is_first", is_first_month)
        .groupBy(*month_keys)
        .agg(
            *sums(*MOMENT_COLUMNS),
            count("*").alias("n_users"),
            count_if("is_first").alias("new_users"),
        )
        .select(
            *month_keys,
            *summary_columns(),
            "n_users",
            "new_users",
            F.sum("n").over(Window.orderBy(*month_keys)).alias("running_n"),
        )
    )


def summarize_by_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Summarize ratings per genre, counting each rating once for every genre of its movie."""
    movie_genres = movies.select("movie_id", split_genres().alias("names"))
    genre = explode("names").alias("genre")
    genre_totals = (
        ratings.groupBy("movie_id")
        .agg(*moment_aggregates())
        .join(movie_genres, "movie_id")
        .select(genre, *MOMENT_COLUMNS)
        .groupBy("genre")
        .agg(*sums(*MOMENT_COLUMNS), count("*").alias("n_movies"))
    )
    pairs = ratings.select("user_id", "movie_id")
    hot_keys = HotKeyDetector(pairs)
    pairs_with_genres = lookup_join(
        pairs, movie_genres, "movie_id", "inner", hot=hot_keys
    )
    user_counts = (
        repartition_with_salt(pairs_with_genres, "user_id", hot_keys)
        .select(genre, "user_id")
        .groupBy("genre")
        .agg(count_distinct("user_id").alias("n_users"))
    )
    joined = genre_totals.join(user_counts, "genre")
    return joined.select("genre", *summary_columns(), "n_movies", "n_users")


def summarize_by_movie_age(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Summarize ratings by the movie's age in years at the time of rating."""
    return (
        ratings.groupBy("movie_id", utc_year().alias("rating_year"))
        .agg(*moment_aggregates())
        .join(select_movie_attributes(movies), "movie_id", "left")
        .groupBy((col("rating_year") - col("release_year")).alias("age_years"))
        .agg(*sums(*MOMENT_COLUMNS), count_distinct("movie_id").alias("n_movies"))
        .select("age_years", *summary_columns(), "n_movies")
    )
