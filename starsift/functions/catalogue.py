"""Column expressions for parsing movie titles and genres."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    regexp_extract,
    split,
    substring,
    trim,
)


def release_year(title_col: str = "title") -> Column:
    """Extract the year from a title such as ``Dovkel (2001)``, or null if it can't be parsed.

    The year is extracted by position, as the four characters before the last one. The title isn't
    trimmed, so a trailing space after the closing parenthesis gives null.
    """
    digits = regexp_extract(substring(title_col, -5, 4), r"\A *([+-]?[0-9]+) *\z", 1)
    return digits.try_cast("int")


def split_genres(genres_col: str = "genres") -> Column:
    """Split a ``|``-delimited genres string into distinct, trimmed, non-empty names."""
    genre_names = split(trim(genres_col), r" *\| *")
    return array_remove(array_distinct(genre_names), "")
