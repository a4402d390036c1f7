from datetime import date

import pytest
from pyspark.sql.functions import col, lit, struct

from starsift.functions.catalogue import release_year, split_genres
from starsift.functions.dates import utc_date, utc_month, utc_year
from starsift.functions.scale import clip_rating, is_valid_rating, format_rating
from starsift.functions.statistics import rmse
from tests.support import as_tuples, table


def evaluate_column(spark, column, schema, values) -> dict:
    df = table(spark, [(value,) for value in values], schema)
    return dict(as_tuples(df.select("*", column)))


def test_release_year_is_parsed_by_position(spark):
    expected = {
        "Amélie (2001)": 2001,
        "🎞🎞 (1999)": 1999,
        "1984": 198,
        "7)": 7,
        "Odd ( -5 )": -5,
        "Late (1995) ": None,
        "Half (19.5)": None,
        "Wide (２００１)": None,
        "Broken (199\n)": None,
        "No Year": None,
        "5": None,
        "": None,
        None: None,
    }
    assert evaluate_column(spark, release_year(), "title string", expected) == expected


def test_split_genres_trims_and_deduplicates(spark):
    expected = {
        " Saga | Road Trip |Saga||saga|": ["Saga", "Road Trip", "saga"],
        " | ": [],
        None: None,
    }
    assert evaluate_column(spark, split_genres(), "genres string", expected) == expected


def test_dates_are_in_utc(spark):
    expected = {
        946_684_800: (date(2000, 1, 1), 2000, 1),
        -1: (date(1969, 12, 31), 1969, 12),
        9_999_999_999: (date(2286, 11, 20), 2286, 11),
        None: (None, None, None),
    }
    fields = struct(utc_date(), utc_year(), utc_month())
    assert evaluate_column(spark, fields, "ts bigint", expected) == expected


def test_rating_validation_clipping_and_formatting(spark):
    expected = {
        4.0: (True, 4.0, "4"),
        0.5: (True, 0.5, "0.5"),
        4.25: (False, 4.25, "4.25"),
        0.0: (False, 0.5, "0"),
        10.0: (False, 5.0, "10"),
        None: (False, None, None),
    }
    fields = struct(is_valid_rating(), clip_rating("rating"), format_rating())
    assert evaluate_column(spark, fields, "rating double", expected) == expected


def test_rmse_is_null_if_a_prediction_is_missing(spark):
    df = table(spark, [(4.0, 1.0), (2.0, None)], "rating double, prediction double")
    partial_rmse, constant_rmse = df.agg(
        rmse(col("prediction")), rmse(lit(1.0))
    ).first()
    assert partial_rmse is None
    assert constant_rmse == pytest.approx(5**0.5)
