from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from starsift.storage import scratch
from starsift.storage.files import OwnedDirectory
from starsift.storage.scratch import (
    materialize,
    noted_size,
    release,
    row_count,
    scratch_scope,
    get_checkpoint_dir,
    totals,
)
from starsift.storage.sizes import decoded_size
from starsift.storage.task_paths import resolve_uri
from starsift.storage.versions import find_latest_version, get_latest_version, publish
from tests.support import as_tuples, count_jobs


def get_table_path(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    assert get_table_path(materialize(spark.range(3))).is_relative_to(
        urlparse(get_checkpoint_dir(spark)).path
    )


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///x"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///x"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_cleanup_removes_only_owned_scratch_data(spark, folder):
    spark.range(3).write.parquet(folder)
    external_df = spark.read.parquet(folder)
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_path = get_table_path(materialize(external_df))
    release(external_df, outer_df.select("id"))
    assert (
        get_table_path(external_df).exists()
        and get_table_path(outer_df).exists()
        and not inner_path.exists()
    )
    release(outer_df)
    assert not get_table_path(outer_df).exists()
    with pytest.raises(FileExistsError):
        OwnedDirectory(spark, folder)


@pytest.mark.parametrize("n", [0, 500])
def test_scratch_table_totals_and_sizes_trigger_no_spark_jobs(spark, n):
    text_expr = "nullif(repeat('é', int(id % 7)), '')"
    columns = (
        "id",
        f"{text_expr} AS text",
        "sequence(0, id % 3) AS list",
        f"struct({text_expr}) AS `a.b`",
    )
    scratch_df = materialize(
        spark.range(n, numPartitions=3).selectExpr(*columns), noting=["max(id)"]
    )
    projections = [
        scratch_df.drop("a.b"),
        scratch_df.selectExpr("text AS t", "text", "id / 2"),
    ]
    actual = []

    def collect_metrics() -> None:
        actual.extend(
            [
                row_count(scratch_df),
                *totals(scratch_df, "max(id)"),
                *map(noted_size, projections),
            ]
        )

    assert count_jobs(spark, collect_metrics) == 0
    assert actual == [n, n - 1 if n else None, *map(decoded_size, projections)]


def test_noted_size_is_none_when_view_may_exceed_source_size(spark):
    scratch_df = materialize(spark.range(50).selectExpr("id", "string(id) AS text"))
    expanded_dfs = [
        scratch_df.selectExpr("repeat(text, 99) AS text"),
        scratch_df.selectExpr("explode(sequence(0, id))"),
        scratch_df.union(scratch_df),
        scratch_df.join(scratch_df.selectExpr("id DIV 9 AS id"), "id"),
    ]
    assert list(map(noted_size, expanded_dfs)) == [None] * 4
    assert noted_size(scratch_df.filter("id < 9")) >= decoded_size(
        scratch_df.filter("id < 9")
    )


def test_totals_are_recomputed_when_observed_metrics_are_missing(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_WAITS_FOR_TOTALS", 0)
    scratch_df = materialize(spark.range(5), noting=["sum(id)"])
    assert (
        row_count(scratch_df),
        totals(scratch_df, "sum(id)"),
        noted_size(scratch_df),
    ) == (5, (10,), None)


def test_readers_see_latest_committed_version(spark, folder):
    assert find_latest_version(spark, folder) is None
    with pytest.raises(FileNotFoundError):
        get_latest_version(spark, folder)
    for value in (1, 2):
        with publish(spark, folder) as version:
            version.write("numbers", spark.range(value, value + 1))
    with pytest.raises(KeyboardInterrupt), publish(spark, folder) as version:
        version.write("numbers", spark.range(3, 4))
        raise KeyboardInterrupt
    assert as_tuples(get_latest_version(spark, folder).read("numbers")) == [(2,)]


def test_resolve_uri_supports_hadoop_schemes():
    for scheme in ("s3", "s3a", "S3N"):
        file_system, path = resolve_uri(
            f"{scheme}://bucket/a%20b/s3a:c?region=eu-west-1"
        )
        assert (file_system.type_name, path) == ("s3", "bucket/a b/s3a:c")
    assert resolve_uri("file:/data/a%20b")[1] == "/data/a b"
