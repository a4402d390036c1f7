"""Headerless ``::``-delimited text: ``user::movie::rating::ts`` and ``movie::title::genres``.

The format has no quoting, so it is read as plain text rather than as CSV. Every line is either
parsed or rejected: `parse_*` returns the valid lines and `get_rejected_*` the rest, with a reason.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    translate,
    trim,
    when,
)

from starsift.functions.scale import is_valid_rating, format_rating

DELIMITER = "::"

# Regexes for individual fields. Eighteen digits always fit in a bigint.
_ID_PATTERN = r"[0-9]{1,18}"
_TIMESTAMP_PATTERN = r"-?[0-9]{1,10}"
_NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
_RATING_VALUE_PATTERN = r"(?:0+\.50*|0*[1-4](?:\.[05]0*)?|0*5(?:\.0+)?)"

_RATING_LINE_PATTERN = rf"(?s)\A *{_ID_PATTERN} *:: *{_ID_PATTERN} *:: *{_RATING_VALUE_PATTERN} *::(?!.*::)"
_MOVIE_LINE_PATTERN = rf"\A *{_ID_PATTERN} *(?:::|\z)"


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read the UTF-8 files in a directory as ``line_id, file_name, line``.

    ``line_id`` is a struct sort key, not a number: it orders lines by file name, then by position
    in the file. It requires no shuffle, and large files are still split across tasks.
    """
    lines_df = (
        spark.read.schema("value string")
        .option("recursiveFileLookup", True)
        .text(input_dir)
    )
    sort_key = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
    )
    return lines_df.select(
        sort_key.alias("line_id"),
        col("_metadata.file_path").alias("file_name"),
        col("value").alias("line"),
    )


def is_rating_line() -> Column:
    """Check that ``line`` has four fields, two valid ids and a rating on the rating scale."""
    return col("line").rlike(_RATING_LINE_PATTERN)


def is_movie_line() -> Column:
    """Check that ``line`` starts with a valid movie id."""
    return col("line").rlike(_MOVIE_LINE_PATTERN)


def _matches(field: Column, pattern: str) -> Column:
    return field.rlike(rf"\A *{pattern} *\z")


def parse_ratings(lines_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse valid rating lines into typed columns, preceded by the `keep` columns.

    A malformed timestamp becomes null and does not cause the rating to be rejected.
    """
    # `substring_index` is about three times as fast as `split`, which evaluates a regex.
    prefixes = [substring_index("line", DELIMITER, count) for count in (1, 2, 3)]
    user_id, movie_id, rating = (
        substring_index(prefix, DELIMITER, -1) for prefix in prefixes
    )
    ts = substr("line", length(prefixes[-1]) + len(DELIMITER) + 1)
    return lines_df.filter(is_rating_line()).select(
        *keep,
        user_id.try_cast("bigint").alias("user_id"),
        movie_id.try_cast("bigint").alias("movie_id"),
        rating.try_cast("double").alias("rating"),
        when(_matches(ts, _TIMESTAMP_PATTERN), ts.try_cast("bigint")).alias("ts"),
    )


def get_rejected_ratings(lines_df: DataFrame) -> DataFrame:
    """Return the lines that `parse_ratings` rejects, with the first matching ``reason``."""
    fields = split("line", DELIMITER)
    reason = (
        when(trim("line") == "", "blank")
        .when(size(fields) != 4, "field_count")
        .when(~_matches(get(fields, 0), _ID_PATTERN), "bad_user_id")
        .when(~_matches(get(fields, 1), _ID_PATTERN), "bad_movie_id")
        .when(~_matches(get(fields, 2), _NUMBER_PATTERN), "bad_rating")
        .otherwise("off_scale")
    )
    return lines_df.filter(~is_rating_line()).withColumn("reason", reason)


def parse_movies(lines_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse valid movie lines into typed columns, preceded by the `keep` columns.

    Lines are split on the first two delimiters only. Missing fields become empty strings, and text
    is not trimmed or normalized.
    """
    movie_id, title, genres = (
        coalesce(get("fields", index), lit("")) for index in range(3)
    )
    return (
        lines_df.filter(is_movie_line())
        .withColumn("fields", split("line", DELIMITER, 3))
        .select(
            *keep,
            movie_id.try_cast("bigint").alias("movie_id"),
            title.alias("title"),
            genres.alias("genres"),
        )
    )


def get_rejected_movies(lines_df: DataFrame) -> DataFrame:
    """Return the lines that `parse_movies` rejects, with a ``reason``."""
    reason = when(trim("line") == "", "blank").otherwise("bad_movie_id")
    return lines_df.filter(~is_movie_line()).withColumn("reason", reason)


def get_unwritable_reason() -> Column:
    """Return the reason a rating cannot round-trip through the line format, or null if it can."""
    return (
        when(isnull("user_id"), "bad_user_id")
        .when(
            ~coalesce(col("movie_id").between(0, 10**18 - 1), lit(False)),
            "bad_movie_id",
        )
        .when(~is_valid_rating(), "off_scale")
        .when(~col("ts").between(1 - 10**10, 10**10 - 1), "bad_ts")
    )


def format_rating_line() -> Column:
    """Serialize a rating in the format `parse_ratings` reads. A null ``ts`` is an empty field."""
    ts = coalesce(col("ts").cast("string"), lit(""))
    return concat_ws(DELIMITER, "user_id", "movie_id", format_rating(), ts)


def format_movie_line() -> Column:
    """Serialize a movie in the format `parse_movies` reads.

    Null text becomes an empty field and line breaks become spaces. The format has no quoting, so
    consecutive colons in a title are collapsed and a trailing colon is removed.
    """
    text_cols = (coalesce(name, lit("")) for name in ("title", "genres"))
    title, genres = (translate(text_col, "\r\n", "  ") for text_col in text_cols)
    title = regexp_replace(regexp_replace(title, ":+", ":"), r":\z", "")
    return concat_ws(DELIMITER, "movie_id", title, genres)
