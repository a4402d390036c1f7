import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from starsift.operators.describe import profile_tables, compute_exact_quantiles
from starsift.operators.ranking import top_k, top_k_per_group, add_cumulative_position
from tests.support import (
    as_tuples,
    assert_same_rows,
    get_physical_plan,
    session_settings,
    table,
)


@pytest.fixture
def many_slices(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_cumulative_positions_continue_across_partitions(spark, many_slices):
    rows = [(key % 2, key, key % 5 + 1) for key in range(400)]
    positions_df = add_cumulative_position(
        table(spark, rows, "g int, key int, w int"), ["g"], [desc("key")], "w"
    )
    expected = [
        (
            g,
            key,
            w,
            sum(r[2] for r in rows[key + 2 :: 2]),
            sum(r[2] for r in rows[g::2]),
        )
        for g, key, w in rows
    ]
    assert_same_rows(
        positions_df.select("g", "key", "w", "before", "group_size"), expected
    )


def test_quantiles_match_numpy(spark, many_slices):
    rng = np.random.default_rng(1)
    group_specs = [(9, 1), (9, 2), (3, 50), (900, 700)]
    groups = [rng.integers(0, high, size) * 0.5 for high, size in group_specs]
    counts = [
        (group, value, n)
        for group, values in enumerate(groups)
        for value, n in zip(*np.unique(values, return_counts=True))
    ]
    probabilities = {"min": 0, "ninth": 1 / 9, "q1": 0.25, "median": 0.5, "max": 1}
    actual_df = compute_exact_quantiles(
        table(spark, counts, "g int, value double, n bigint"), ["g"], probabilities
    )
    expected = [
        (g, *np.quantile(values, list(probabilities.values())))
        for g, values in enumerate(groups)
    ]
    assert_same_rows(actual_df, expected)


def test_profile_tables_computes_column_statistics(spark):
    df = table(
        spark, [(1, "a"), (2, ""), (3,), (4,), ()], "x int, words string, gone double"
    )
    null_stats = (None,) * 6
    assert_same_rows(
        profile_tables({"full": df, "empty": df.limit(0)}),
        [
            ("full", "x", "number", 5, 1, 1.0, 1.75, 2.5, 2.5, 3.25, 4.0),
            ("full", "words", "text", 5, 3, *null_stats),
            ("full", "gone", "number", 5, 5, *null_stats),
        ],
    )


def test_top_k_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("g", col("id") % 2)
    overall_df = top_k(df, [desc("g"), "id"], 2)
    per_group_df = top_k_per_group(df, ["g"], [desc("id")], 1)
    assert "TakeOrderedAndProject" in get_physical_plan(overall_df)
    assert "Partial" in get_physical_plan(per_group_df).split("Exchange")[1]
    assert as_tuples(overall_df) == [(1, 1, 1), (2, 3, 1)]
    assert_same_rows(per_group_df, [(98, 0, 1), (99, 1, 1)])
