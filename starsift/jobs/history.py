"""Maintain an append-only rating history, deduplicating incoming ratings.

Each version contains only the rows added by its run, so a merge never rewrites existing data. The
full history is the union of all complete versions; don't prune them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starsift.operators.joins import lookup_join
from starsift.operators.stacking import union_with_label
from starsift.sources.archives import read_archives, unpack
from starsift.sources.lines import parse_ratings, read_lines, get_rejected_ratings
from starsift.storage.scratch import materialize, scratch_scope
from starsift.storage.versions import (
    Version,
    find_versions_by_number,
    get_latest_version,
    publish,
    publish_if_absent,
)

_RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


def init_history(ratings: DataFrame, folder: str) -> Version:
    """Initialize the history from the stored ratings, unless one already exists in `folder`."""
    initial_df = ratings.select(*_RATING_COLUMNS, lit("stored").alias("source"))
    return publish_if_absent(
        ratings.sparkSession,
        folder,
        lambda version: version.write("ratings", initial_df),
    )


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ratings, each with its ``source``: ``stored``, ``text`` or ``archive``."""
    versions = find_versions_by_number(
        spark, folder, range(1, get_latest_version(spark, folder).number + 1)
    )
    return spark.read.parquet(*(f"{version.path}/ratings" for version in versions))


@scratch_scope()
def merge_deliveries(
    spark: SparkSession, rating_folder: str, archive_folder: str, folder: str
) -> Version:
    """Append the distinct incoming ratings not already in the history, using null-safe matching.

    A rating present in both inputs gets the source ``text``. Publishes the new ``ratings``, along
    with ``rejected_archives``, ``rejected_archive_lines`` and ``rejected_text_lines``.
    """
    archives = unpack(read_archives(spark, archive_folder))
    text_lines = read_lines(spark, rating_folder).drop("line_id")
    lines_by_source = {"archive": archives.rating_lines(), "text": text_lines}
    parsed = union_with_label(
        "source", {source: parse_ratings(df) for source, df in lines_by_source.items()}
    )
    incoming = materialize(
        parsed.groupBy(_RATING_COLUMNS).agg(F.max("source").alias("source"))
    )
    history = read_history(spark, folder).select(_RATING_COLUMNS)
    existing = lookup_join(
        history, incoming, _RATING_COLUMNS, "left_semi", match_nulls=True
    ).distinct()
    new_ratings = lookup_join(
        incoming, materialize(existing), _RATING_COLUMNS, "left_anti", match_nulls=True
    )
    rejected = {
        f"rejected_{source}_lines": get_rejected_ratings(df)
        for source, df in lines_by_source.items()
    }
    with publish(spark, folder) as version:
        version.write_all(
            {
                "ratings": new_ratings,
                "rejected_archives": archives.rejected(),
                **rejected,
            }
        )
    return version
