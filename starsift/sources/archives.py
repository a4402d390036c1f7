"""Read zipped exports, each containing a ``ratings.dat`` and a ``movies.dat``.

Compressed zip members are not splittable, so each archive is decompressed by a single task. That
step only writes text chunks to a scratch table, so lines can then be split and parsed in parallel
regardless of archive size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count_if,
    explode_outer,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    substring_index,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.operators.joins import lookup_join
from starsift.session import temporary_defaults
from starsift.sources.lines import is_movie_line, is_rating_line
from starsift.sources.unzip import (
    CHUNK_SCHEMA,
    MOVIES_MEMBER,
    RATINGS_MEMBER,
    unzip_batches,
)
from starsift.storage.files import list_input_files, qualify_path
from starsift.storage.scratch import materialize, totals
from starsift.storage.sizes import estimate_size_in_bytes

MAX_BYTES_IN_MEMORY = 128 * 1024 * 1024
_MIN_BYTES_PER_TASK = 16 * 1024 * 1024
_ARCHIVE_NAME_PATTERN = r"(?i)(\.zip|/[^./]+)\z"
_RETRACTION_COUNT_SQL = "count_if(retracts_text)"
# Small Arrow batches make a Python worker hold one large archive at a time, not most of a partition.
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}


def _read_binary_files(spark: SparkSession, input_dir: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
    )


def _is_archive(path_col: str = "_metadata.file_path") -> Column:
    return col(path_col).rlike(_ARCHIVE_NAME_PATTERN)


def compute_folder_fingerprint(spark: SparkSession, input_dir: str) -> str:
    """Return a short fingerprint that changes when an archive is added, removed or replaced."""
    files = _read_binary_files(spark, input_dir).where(_is_archive())
    checksum = files.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return f"{list_input_files(files).where(_is_archive('uri')).count()}-{(checksum or 0) % 2**64:016x}"


def read_archives(
    spark: SparkSession, input_dir: str, max_bytes_in_memory: int = MAX_BYTES_IN_MEMORY
) -> DataFrame:
    """Read the files under `input_dir` as ``archive_id, file_name, zip_bytes, uri, is_skipped``.

    A file is treated as an archive if its name ends in ``.zip`` (case-insensitive) or has no
    extension, which is common for downloads. Other files are flagged ``is_skipped``: they are
    listed but never opened. Following Spark's convention, files and directories whose names start
    with ``_`` or ``.`` are considered incomplete and are not listed.

    Small archives are loaded into ``zip_bytes``. Larger ones are referenced by ``uri`` and streamed
    during unpacking, so there is no limit on archive size.

    An ``archive_id`` depends only on the file's relative path, so it is stable when files are added
    or the directory moves. A top-level file with a numeric name, such as ``17.zip``, uses that
    number. All other ids are a hash of the relative path.
    """
    files = _read_binary_files(spark, input_dir)
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_in_bytes(files) // _MIN_BYTES_PER_TASK,
    )
    small_archives = files.where(
        _is_archive() & (col("length") <= max_bytes_in_memory)
    ).select(
        _uri_to_path("_metadata.file_path").alias("file_name"),
        col("content").alias("zip_bytes"),
    )
    # The file listing also includes empty files, for which the binaryFile source returns no row.
    remaining_files = (
        list_input_files(files)
        .withColumn("file_name", _uri_to_path("uri"))
        .join(small_archives.select("file_name"), "file_name", "left_anti")
        .repartition(num_partitions, "uri")
    )
    archives = small_archives.coalesce(num_partitions).unionByName(
        remaining_files, allowMissingColumns=True
    )
    archive_id = _derive_archive_id(
        qualify_path(spark, input_dir).removeprefix("file:")
    )
    is_skipped = (~_is_archive("file_name")).alias("is_skipped")
    return archives.select(
        archive_id.alias("archive_id"), "file_name", "zip_bytes", "uri", is_skipped
    )


def _derive_archive_id(input_dir: str) -> Column:
    relative_path = substr("file_name", lit(len(input_dir.rstrip("/")) + 2))
    numeric_id = regexp_extract(
        relative_path, r"\A(0|-?[1-9][0-9]*)\.zip\z", 1
    ).try_cast("bigint")
    return coalesce(numeric_id, xxhash64(relative_path))


def _uri_to_path(uri_col: str) -> Column:
    path = regexp_replace(uri_col, r"\Afile:/+", "/")
    return url_decode(regexp_replace(path, r"\+", "%2B"))


@dataclass(frozen=True)
class UnpackedArchives:
    """Decompressed archives: one header row (null ``member``) per archive, plus its text chunks."""

    chunks: DataFrame

    def statuses(self) -> DataFrame:
        """Return each file's status: ok, skipped, unreadable, missing_member or repeated_member."""
        headers = self.chunks.where(col("member").isNull())
        return headers.select("archive_id", "file_name", "status")

    def rejected(self) -> DataFrame:
        """Return the archives that can't be loaded, with their status as the ``reason``."""
        failed_archives = self.statuses().where("status NOT IN ('ok', 'skipped')")
        return failed_archives.withColumnRenamed("status", "reason")

    def lines(self) -> DataFrame:
        """Return numbered lines from the rating and movie members of all readable archives."""
        return _split_lines(self.chunks)

    def rating_lines(self) -> DataFrame:
        """Return the rating lines from valid archives."""
        return _split_lines(self.chunks.where(_is_valid_member(RATINGS_MEMBER)))

    def movie_lines(self) -> DataFrame:
        """Return the movie lines from valid archives."""
        return _split_lines(self.chunks.where(_is_valid_member(MOVIES_MEMBER)))

    def audit(self) -> DataFrame:
        """Return each archive's status and, if it is ok, its valid and malformed line counts."""
        line_kind = when(
            _is_valid_member(RATINGS_MEMBER), when(is_rating_line(), 0).otherwise(1)
        ).when(_is_valid_member(MOVIES_MEMBER), when(is_movie_line(), 2).otherwise(3))
        count_names = ("good_ratings", "bad_ratings", "good_movies", "bad_movies")
        count_exprs = [
            when(col("status") == "ok", count_if(col("kind") == kind)).alias(name)
            for kind, name in enumerate(count_names)
        ]
        archive_chunks = self.chunks.where("status != 'skipped'")
        lines = archive_chunks.withColumn("line", explode_outer(split("text", "\n")))
        return (
            lines.withColumn("kind", line_kind)
            .groupBy("archive_id", "status")
            .agg(*count_exprs)
        )


def unpack(archives: DataFrame) -> UnpackedArchives:
    """Decompress the output of `read_archives`, or a table of ``archive_id, file_name, zip_bytes``."""
    if "uri" not in archives.columns:
        archives = archives.selectExpr(
            "*", "string(NULL) AS uri", "false AS is_skipped"
        )
    source_df = archives.select(
        "archive_id", "file_name", "zip_bytes", "uri", "is_skipped"
    )
    decompressed_df = source_df.mapInArrow(
        unzip_batches, from_arrow_schema(CHUNK_SCHEMA)
    )
    with temporary_defaults(decompressed_df.sparkSession, _SMALL_BATCH_SETTINGS):
        chunks = materialize(decompressed_df, noting=[_RETRACTION_COUNT_SQL])
    if any(totals(chunks, _RETRACTION_COUNT_SQL)):
        retracted_ids = chunks.where("retracts_text").select("archive_id")
        headers = chunks.where("member IS NULL")
        text_chunks = chunks.where("member IS NOT NULL")
        chunks = headers.unionByName(
            lookup_join(text_chunks, retracted_ids, "archive_id", "left_anti")
        )
    return UnpackedArchives(chunks)


def _is_valid_member(member_name: str) -> Column:
    return (col("status") == "ok") & (substring_index("member", "/", -1) == member_name)


def _split_lines(chunks: DataFrame) -> DataFrame:
    lines = chunks.select("*", posexplode(split("text", "\n")).alias("offset", "line"))
    line_no = (col("first_line_no") + col("offset")).alias("line_no")
    return lines.select("archive_id", "member", line_no, "line")
