"""Publish the training and validation sets used by downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if

from starsift.functions.statistics import checksum
from starsift.jobs.checks import require
from starsift.operators.holdout import DEFAULT_SEED, DEFAULT_SHARE
from starsift.operators.split import Split, split_ratings
from starsift.session import run_concurrently
from starsift.storage.scratch import scratch_scope
from starsift.storage.versions import Version, get_latest_version, publish


@scratch_scope()
def prepare_split(
    ratings: DataFrame,
    movies: DataFrame | None,
    output: str,
    share: float = DEFAULT_SHARE,
    seed: int = DEFAULT_SEED,
) -> Version:
    """Publish the ``train`` and ``validation`` feature tables in a single version.

    Pass None for `movies` if the ratings already include title and genres.
    """
    split = split_ratings(ratings, share, seed).with_catalogue(movies)
    with publish(ratings.sparkSession, output) as version:
        verify_split(
            ratings, Split(**version.write_all(split.feature_tables().tables()))
        )
    return version


def load_split(spark: SparkSession, folder: str) -> Split:
    """Load both sets from the latest version published by `prepare_split`."""
    return Split(**get_latest_version(spark, folder).read_all(["train", "validation"]))


def verify_split(ratings: DataFrame, split: Split) -> None:
    """Raise unless the split matches the input and every user and movie appears in training."""
    aggs = [count("*").alias("n"), checksum("user_id", "movie_id", "rating")]
    in_train = bool_or(col("split") == "train").alias("is_trained")
    checks = {"given": ratings.agg(*aggs), "stored": split.stacked().agg(*aggs)}
    for key in ("user_id", "movie_id"):
        per_key = split.stacked().groupBy(key).agg(in_train)
        checks[key] = per_key.agg(count_if(~col("is_trained")))
    results = run_concurrently(
        ratings.sparkSession, {name: df.first for name, df in checks.items()}
    )

    expected = results.pop("given")
    actual = results.pop("stored")
    require(actual.n == expected.n, f"{expected.n} ratings were split into {actual.n}")
    require(
        actual.checksum == expected.checksum,
        "the sets hold other ratings than the input",
    )
    for key, (n_unseen,) in results.items():
        require(not n_unseen, f"{n_unseen} values of {key} occur in validation only")
