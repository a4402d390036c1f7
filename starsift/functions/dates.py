"""Date parts from epoch seconds, always in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, date_from_unix_date, floor, month, year

SECONDS_PER_DAY = 86_400


def utc_date(ts_col: str = "ts") -> Column:
    """Convert a column of epoch seconds to a UTC date."""
    return date_from_unix_date(floor(col(ts_col) / SECONDS_PER_DAY).cast("int"))


def utc_year(ts_col: str = "ts") -> Column:
    """Extract the UTC year from a column of epoch seconds."""
    return year(utc_date(ts_col))


def utc_month(ts_col: str = "ts") -> Column:
    """Extract the UTC month (1 to 12) from a column of epoch seconds."""
    return month(utc_date(ts_col))
