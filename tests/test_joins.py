import pytest
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from starsift.operators.joins import (
    HotKeyDetector,
    repartition_with_salt,
    can_broadcast,
    left_join_skewed_table,
    lookup_join,
)
from starsift.storage.scratch import materialize
from starsift.storage.sizes import estimate_size_in_bytes
from tests.support import assert_same_rows, get_physical_plan, session_settings, table


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 7, a third null, and the rest unique."""
    key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END")
    return spark.range(3000, numPartitions=4).withColumn("key", key)


@pytest.fixture
def names(spark):
    rows = [(7, "hot"), (7, "hot again"), (None, "nobody"), (5, "cold"), (4, "unused")]
    return table(spark, rows, "key int, name string")


def max_partition_share(df) -> float:
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = [
            n for _, n in df.groupBy(spark_partition_id()).count().collect()
        ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(
    no_broadcast, skewed, names, how, match_nulls
):
    condition = (
        skewed.key.eqNullSafe(names.key) if match_nulls else skewed.key == names.key
    )
    expected = skewed.join(names, condition, how).drop(names.key)
    actual = lookup_join(skewed, names, "key", how, match_nulls=match_nulls)
    assert actual.columns == expected.columns
    assert "Broadcast" not in get_physical_plan(actual)
    assert_same_rows(actual, expected)


def test_salting_spreads_hot_keys_across_partitions(no_broadcast, skewed, names):
    assert max_partition_share(skewed.join(names, "key", "left")) > 0.33
    assert max_partition_share(lookup_join(skewed, names, "key")) < 0.17
    assert (
        max_partition_share(
            repartition_with_salt(skewed, "key", HotKeyDetector(skewed))
        )
        < 0.17
    )


def test_salting_spreads_duplicate_rows_across_partitions(spark, no_broadcast, names):
    duplicates_df = spark.range(3200, numPartitions=32).select(lit(7).alias("key"))
    assert max_partition_share(lookup_join(duplicates_df, names, "key")) < 0.3


def test_salting_spreads_right_side_hot_keys_across_partitions(
    spark, no_broadcast, skewed
):
    left_df = spark.range(400).selectExpr("id AS key", "-id AS value")
    joined_df = left_join_skewed_table(left_df, skewed, ["key"])
    assert_same_rows(joined_df, left_df.join(skewed, "key", "left"))
    assert max_partition_share(joined_df) < 0.17


def test_broadcasts_only_tables_within_threshold(spark, skewed, names):
    assert "BroadcastHashJoin" in get_physical_plan(lookup_join(skewed, names, "key"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5000"}):
        small_df = skewed.select((col("id") % 2).alias("key")).distinct()
        assert not can_broadcast(small_df)
        assert can_broadcast(materialize(small_df))
        assert not can_broadcast(materialize(skewed))


def test_large_highly_compressed_catalogue_is_not_broadcast(spark):
    def make_catalogue(n_rows: int):
        columns = (
            "if(id > 2000000, 7, id DIV 2000) AS key",
            "repeat('Same Title ', 5) AS name",
        )
        return materialize(spark.range(n_rows, numPartitions=2).selectExpr(*columns))

    ratings_df = spark.range(5_000_000).selectExpr(
        "if(id % 3 = 0, 7, id % 1000) AS key", "id"
    )
    large_df = make_catalogue(3_000_000)
    assert estimate_size_in_bytes(large_df) < 100_000
    plan = get_physical_plan(left_join_skewed_table(ratings_df, large_df, ["key"]))
    assert "Broadcast" not in plan and "_salt" in plan
    assert "BroadcastHashJoin" in get_physical_plan(
        left_join_skewed_table(ratings_df, make_catalogue(1000), ["key"])
    )


def test_precomputed_counts_detect_same_hot_keys_as_scan(skewed):
    counts_df = skewed.groupBy("key").agg(count("*").alias("n"))
    salts_from_scan = HotKeyDetector(skewed).salts(["key"])
    assert (
        HotKeyDetector(skewed, {"key": counts_df}).salts(["key"]).keys()
        == salts_from_scan.keys()
    )
