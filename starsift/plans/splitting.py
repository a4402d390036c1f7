"""Query plans for the train/validation split and its intermediate steps."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.prepare import load_split, prepare_split
from starsift.operators.describe import profile_tables
from starsift.operators.holdout import sample_stratified_holdout
from starsift.operators.split import get_cold_start_rows, split_ratings
from starsift.sources.tables import read_movies, read_ratings
from starsift.storage.scratch import scratch_folder


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rating with its stratum and a flag for the deterministic 10% holdout sample."""
    return sample_stratified_holdout(read_ratings(spark, data_dir)).flagged


def cold_start_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout ratings moved back to training because their user or movie is unseen there."""
    return get_cold_start_rows(read_ratings(spark, data_dir))


def prepare_train_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training and validation sets with their features, and return their union."""
    output_dir = scratch_folder(spark)
    prepare_split(
        read_ratings(spark, data_dir), read_movies(spark, data_dir), output_dir
    )
    return load_split(spark, output_dir).stacked()


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating value's validation share (target 10%) after cold-start reassignment."""
    return split_ratings(read_ratings(spark, data_dir)).balance()


def preview_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six rows of each split."""
    return split_ratings(read_ratings(spark, data_dir)).preview(
        read_movies(spark, data_dir)
    )


def describe_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range, quartiles, mean and null count of every column in each split."""
    split = split_ratings(read_ratings(spark, data_dir))
    features = split.with_catalogue(read_movies(spark, data_dir)).feature_tables()
    return profile_tables(features.tables(), "split")
