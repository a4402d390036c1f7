"""Publish the source data for every table and chart in the analysis report."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit

from starsift.functions.statistics import checksum
from starsift.jobs.checks import require
from starsift.jobs.ingest import build_archive_tables
from starsift.jobs.profile import get_summary_report_builders, build_summary_tables
from starsift.models.comparison import compare_models
from starsift.operators.describe import profile_tables
from starsift.operators.split import Split, split_ratings
from starsift.operators.stacking import create_single_row_df, union_with_label
from starsift.operators.trends import activity_trend, release_year_trend
from starsift.session import run_concurrently
from starsift.storage.scratch import materialize, scratch_scope
from starsift.storage.versions import Version, publish


@scratch_scope()
def publish_report(ratings: DataFrame, movies: DataFrame, output: str) -> Version:
    """Publish the 18 report tables, adding a ``manifest`` once all are read back and verified."""
    with publish(ratings.sparkSession, output) as version:
        _write_report(version, split_ratings(ratings), movies)
    return version


@scratch_scope()
def publish_archive_report(
    spark: SparkSession, archive_folder: str, output: str
) -> Version:
    """Ingest zipped exports with `build_archive_tables` and publish them with a ratings report.

    Each rating uses the title and genres from its source archive.
    """
    tables = build_archive_tables(spark, archive_folder)
    with publish(spark, output) as version:
        ratings = version.write_all(tables)["ratings"].drop("archive_id")
        _write_report(version, split_ratings(ratings).with_catalogue(None), None)
    return version


def _write_report(version: Version, split: Split, movies: DataFrame | None) -> None:
    sections = run_concurrently(
        version.spark,
        {
            "models": partial(_build_model_section, split, movies),
            "profile": partial(_build_profile_section, split.train, movies),
            "data": partial(_build_data_section, split, movies),
        },
    )
    computed = {
        name: table for section in sections.values() for name, table in section.items()
    }
    version.write(
        "manifest", build_verified_manifest(computed, version.write_all(computed))
    )


def build_verified_manifest(
    computed: dict[str, DataFrame], stored: dict[str, DataFrame]
) -> DataFrame:
    """Verify the stored tables against the computed ones and return their manifest.

    The columns are ``table_name, n_rows, total_n, total_value``. The totals are the sums of a
    table's ``n`` and main metric columns, and are null if the column is absent.
    """
    expected = _compute_fingerprints(computed)
    actual = _compute_fingerprints(stored)
    spark = actual.sparkSession
    collected = run_concurrently(
        spark, {"expected": expected.toArrow, "found": actual.toArrow}
    )
    # Skip total_value: floating-point sums depend on row order, and the checksum covers the values.
    expected_rows, actual_rows = (
        collected[name].drop_columns("total_value").to_pylist() for name in collected
    )
    mismatched = [row["table_name"] for row in actual_rows if row not in expected_rows]
    require(
        not mismatched, f"stored tables differ from the computed ones: {mismatched}"
    )
    return spark.createDataFrame(collected["found"].drop_columns("checksum")).coalesce(
        1
    )


def _compute_fingerprints(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the row count, totals and checksum of each table, including empty tables."""

    def serialize_rows(name: str, table: DataFrame) -> DataFrame:
        metric_cols = (
            ["fit"] if name == "loess_trend_release_year" else ["rmse", "mean_rating"]
        )
        count_col = "n" if "n" in table.columns else "NULL"
        value_col = next(
            (metric for metric in metric_cols if metric in table.columns), "NULL"
        )
        exprs = (
            "to_json(struct(*)) AS row",
            f"bigint({count_col}) AS n",
            f"double({value_col}) AS value",
        )
        return table.selectExpr(*exprs)

    rows = union_with_label(
        "table_name",
        {name: serialize_rows(name, table) for name, table in tables.items()},
    )
    table_names = create_single_row_df(
        rows.sparkSession, table_name=explode(lit(list(tables)))
    )
    totals = (F.sum(name).alias(f"total_{name}") for name in ("n", "value"))
    return (
        rows.unionByName(table_names, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(count("row").alias("n_rows"), *totals, checksum("row"))
    )


def _build_data_section(split: Split, movies: DataFrame | None) -> dict[str, DataFrame]:
    features = split.with_catalogue(movies).feature_tables()
    return {
        "preview_splits": materialize(split.preview(movies)),
        "describe_splits": materialize(profile_tables(features.tables(), "split")),
    }


def _build_profile_section(
    train: DataFrame, movies: DataFrame | None
) -> dict[str, DataFrame]:
    spark = train.sparkSession
    tables = build_summary_tables(train, movies)
    summaries = run_concurrently(
        spark, {name: partial(materialize, tables[name]) for name in tables}
    )
    builders = {
        "spline_trend_user": partial(activity_trend, summaries["user_summary"]),
        "spline_trend_movie": partial(activity_trend, summaries["movie_summary"]),
        "loess_trend_release_year": partial(
            release_year_trend, summaries["release_year_summary"]
        ),
        **get_summary_report_builders(summaries),
    }
    tasks = {
        name: partial(_build_and_materialize, build) for name, build in builders.items()
    }
    return summaries | run_concurrently(spark, tasks)


def _build_and_materialize(build: Callable[[], DataFrame]) -> DataFrame:
    return materialize(build())


def _build_model_section(
    split: Split, movies: DataFrame | None
) -> dict[str, DataFrame]:
    comparison = compare_models(split, movies)
    return {
        "lambda_sweep": comparison.sweep(),
        "model_leaderboard": comparison.leaderboard(),
    }
