"""Export ratings and their movies as zip archives, with pseudonymized user ids."""

from contextlib import nullcontext
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from starsift.jobs.checks import fingerprint, fingerprint_totals, require
from starsift.jobs.ingest import build_archive_tables
from starsift.operators.joins import HotKeyDetector, lookup_join
from starsift.operators.ranking import compute_exclusive_prefix_sums
from starsift.session import run_concurrently
from starsift.sources.lines import (
    format_movie_line,
    format_rating_line,
    get_unwritable_reason,
)
from starsift.sources.zipping import write_archives
from starsift.storage.scratch import materialize, scratch_scope, totals
from starsift.storage.versions import Version, publish, publish_beside

# About 30 MB of text, or a third of that compressed.
RATINGS_PER_ARCHIVE = 1_000_000

_EXPORT_COLUMNS = ("archive_id", "user_id", "movie_id", "rating", "ts")


@dataclass(frozen=True)
class ExportResult:
    """The outputs of an export. Only `public` is safe to share.

    `public` contains the ``archives`` folder and a ``manifest``. `private` contains the ``users``
    id mapping and the ``quarantine`` table. `read_back` contains the ratings that were reloaded to
    verify the export, if they were retained.
    """

    public: Version
    private: Version
    read_back: DataFrame | None = field(default=None, compare=False)

    def ratings(self) -> DataFrame:
        """Return the exported ratings as a recipient would load them.

        Columns: ``file_name, user_no, movie_id, rating, ts, title, genres``.
        """
        df = self.read_back
        if df is None:
            df = build_archive_tables(self.public.spark, _archive_folder(self.public))[
                "ratings"
            ]
        id_exprs = "concat(archive_id, '.zip') AS file_name", "user_id AS user_no"
        return df.selectExpr(*id_exprs, "movie_id", "rating", "ts", "title", "genres")


def export_archives(
    ratings: DataFrame,
    movies: DataFrame,
    export_folder: str,
    private_folder: str,
    ratings_per_archive: int = RATINGS_PER_ARCHIVE,
    keep_read_back: bool = False,
) -> ExportResult:
    """Publish all ratings that the export format can represent, including duplicates.

    Users are numbered from 1 in ascending id order. Each archive covers a contiguous range of users
    and contains all their ratings and the catalogue entries of the movies they rated. The export is
    published, replacing the previous one, only after a read-back confirms that it contains exactly
    those ratings.

    With `keep_read_back`, the extracted archives live as long as the caller's scratch scope, and
    `ExportResult.ratings` reuses them instead of extracting them again.
    """
    if ratings_per_archive < 1:
        raise ValueError(
            f"an archive must have room for a rating, not {ratings_per_archive}"
        )
    spark = ratings.sparkSession
    with publish(spark, export_folder) as public, publish_beside(
        public, private_folder
    ) as private:
        expected_fingerprint = _write_export(
            ratings, movies, public, private, ratings_per_archive
        )
        with nullcontext() if keep_read_back else scratch_scope():
            read_back = _verify_export(public, expected_fingerprint)
    return ExportResult(public, private, read_back if keep_read_back else None)


@scratch_scope()
def _write_export(
    ratings: DataFrame,
    movies: DataFrame,
    public: Version,
    private: Version,
    per_archive: int,
) -> tuple:
    """Write the public and private outputs and return the `fingerprint` of the exported ratings."""
    validated = ratings.withColumn("reason", get_unwritable_reason())
    writable = validated.filter("reason IS NULL")
    unwritable = validated.filter("reason IS NOT NULL")
    # Count unwritable ratings under a null user_id, so their scan can be skipped if there are none.
    per_user = validated.groupBy(
        expr("if(reason IS NULL, user_id, NULL)").alias("user_id")
    )
    total_exprs = "sum(if(user_id IS NULL, 0, n))", "sum(if(user_id IS NULL, n, 0))"
    user_counts = materialize(per_user.agg(count("*").alias("n")), noting=total_exprs)
    n_writable, n_unwritable = totals(user_counts, *total_exprs)
    users = private.write_all(
        {
            "users": lambda: _assign_user_numbers(
                user_counts.filter("user_id IS NOT NULL"), per_archive
            ),
            "quarantine": unwritable if n_unwritable else unwritable.limit(0),
        }
    )["users"]

    hot_keys = HotKeyDetector(writable, {"user_id": users}, n_writable or 0)
    pseudonymized = lookup_join(writable, users, "user_id", hot=hot_keys).withColumn(
        "user_id", col("user_no")
    )
    export_df = materialize(
        pseudonymized.select(*_EXPORT_COLUMNS),
        noting=fingerprint_totals(_EXPORT_COLUMNS),
    )
    public.write(
        "manifest", write_archives(*_lines(export_df, movies), _archive_folder(public))
    )
    return fingerprint(export_df)


def _archive_folder(public: Version) -> str:
    return f"{public.path}/archives"


def _assign_user_numbers(user_counts: DataFrame, ratings_per_archive: int) -> DataFrame:
    """Assign each ``user_id`` a ``user_no`` and ``archive_id``, keeping its rating count ``n``."""
    increments = user_counts.selectExpr(
        "struct(user_id, n) AS user", "1L AS users", "n AS ratings"
    )
    return compute_exclusive_prefix_sums(increments, [], "user").selectExpr(
        "user.user_id",
        "users + 1 AS user_no",
        f"ratings DIV {ratings_per_archive} + 1 AS archive_id",
        "user.n",
    )


def _lines(ratings: DataFrame, movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    rated_movies = materialize(ratings.select("archive_id", "movie_id").distinct())
    movie_lines = movies.select("movie_id", format_movie_line().alias("line"))
    archive_movie_lines = lookup_join(rated_movies, movie_lines, "movie_id", "inner")
    return (
        ratings.select(
            "archive_id",
            col("user_id").alias("rank"),
            format_rating_line().alias("line"),
        ),
        archive_movie_lines.withColumnRenamed("movie_id", "rank"),
    )


def _verify_export(public: Version, expected_fingerprint: tuple) -> DataFrame:
    """Reload the archives, verify them against `expected_fingerprint` and return their ratings.

    The left join to movies never drops ratings, and only fans out if an archive has duplicate movie
    ids. Validating the two join inputs is therefore sufficient, and avoids shuffling the ratings.
    """
    tables = build_archive_tables(
        public.spark, _archive_folder(public), with_unjoined=True
    )
    movie_counts = (
        tables["movies"].groupBy("archive_id", "movie_id").agg(count("*").alias("n"))
    )
    results = run_concurrently(
        public.spark,
        {
            "loaded": lambda: fingerprint(
                tables["bare_ratings"].select(*_EXPORT_COLUMNS)
            ),
            "repeated movies": movie_counts.filter("n > 1").count,
            "bad archives": tables["rejected_archives"].count,
            "bad lines": tables["rejected_lines"].count,
        },
    )
    require(
        not (results["bad archives"] or results["bad lines"]),
        f"the export is unreadable: {results}",
    )
    ratings_match = (
        results["loaded"] == expected_fingerprint and not results["repeated movies"]
    )
    require(
        ratings_match,
        f"the export holds other ratings than {expected_fingerprint}: {results}",
    )
    return tables["ratings"]
