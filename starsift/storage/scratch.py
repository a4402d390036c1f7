"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of long computations and has a
measured size, which downstream joins use to choose a join strategy. The size and other metrics are
observed during the write, so retrieving them triggers no Spark job. Scratch data is deleted when
the enclosing `scratch_scope` exits or, outside any scope, when the application does.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import PurePosixPath
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starsift.session import temporary_defaults
from starsift.storage.files import OwnedDirectory
from starsift.storage.sizes import (
    ROW_COUNT,
    estimate_size_from_metrics,
    build_size_aggregates,
)

# Small row groups let many tasks read a single task's output in parallel.
_ROW_GROUP_BYTES = 4 * 1024 * 1024
# Spark may drop the event that reports observed metrics, so limit the number of polls (0.1 s each).
_WAITS_FOR_TOTALS = 20
# Shuffle files upstream of a materialized table are never read again. Without this setting they
# stay on disk until the driver runs garbage collection, and accumulate over a long computation.
_DROP_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_scratch_dir_by_df: WeakKeyDictionary[DataFrame, OwnedDirectory] = WeakKeyDictionary()
_metrics_by_dir: dict[str, dict[str, object]] = {}
_scoped_dirs: ContextVar[list[OwnedDirectory]] = ContextVar("made_in_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starsift-"))
    return sc.getCheckpointDir()


def _create_scratch_dir(spark: SparkSession) -> OwnedDirectory:
    scratch_dir = OwnedDirectory(
        spark, f"{get_checkpoint_dir(spark).rstrip('/')}/starsift-{uuid4().hex}"
    )
    scratch_dir.remove_at_exit()
    _scoped_dirs.get([]).append(scratch_dir)
    return scratch_dir


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch directory on shared storage and return its path."""
    return _create_scratch_dir(spark).path


def materialize(
    rows: DataFrame, compact: bool = False, noting: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a scratch table and return a DataFrame that reads from it.

    `compact` trades encoding time for smaller files, which is worthwhile for a full copy of the
    ratings. `noting` lists SQL aggregates to observe during the write and retrieve with `totals`.
    """
    spark = rows.sparkSession
    scratch_dir = _create_scratch_dir(spark)
    path = f"{scratch_dir.path}/rows"
    schema = rows.schema
    # Dictionary encoding helps with repeated strings, but only adds cost for ids and fitted values.
    has_strings = any(isinstance(field.dataType, StringType) for field in schema)
    options = {
        "parquet.enable.dictionary": has_strings,
        "parquet.block.size": _ROW_GROUP_BYTES,
    }
    if compact:
        options |= {"parquet.enable.dictionary": True, "compression": "zstd"}
    observation = Observation()
    aggregates = dict.fromkeys([*build_size_aggregates(schema), *noting])
    observed_df = rows.observe(
        observation, *(F.expr(expr).alias(expr) for expr in aggregates)
    )
    with temporary_defaults(spark, _DROP_SHUFFLES):
        observed_df.write.options(**options).parquet(path)
    df = spark.read.schema(schema).parquet(path)
    _scratch_dir_by_df[df], _metrics_by_dir[scratch_dir.name] = (
        scratch_dir,
        _get_observed_metrics(observation),
    )
    return df


def _get_observed_metrics(observation: Observation) -> dict[str, object]:
    for _ in range(_WAITS_FOR_TOTALS):
        if (row := observation._jo.getRowOrEmpty()).isDefined():
            return observation.get if row.get().size() else {}
    return {}


def totals(df: DataFrame, *aggregates: str) -> tuple:
    """Evaluate SQL aggregates over a DataFrame. No job runs if `materialize` observed them all."""
    scratch_dir = _scratch_dir_by_df.get(df)
    metrics = _metrics_by_dir.get(scratch_dir and scratch_dir.name, {})
    if metrics.keys() >= set(aggregates):
        return tuple(metrics[aggregate] for aggregate in aggregates)
    return tuple(df.selectExpr(*aggregates).first())


def row_count(df: DataFrame) -> int:
    """Return the row count. No job runs for a DataFrame returned by `materialize`."""
    return totals(df, ROW_COUNT)[0]


def noted_size(view: DataFrame) -> int | None:
    """Return an upper bound on the decoded size of a filtered or projected scratch table.

    Returns None for any other DataFrame.
    """
    dir_names = {PurePosixPath(uri).parent.parent.name for uri in view.inputFiles()}
    metrics = _metrics_by_dir.get(dir_names.pop()) if len(dir_names) == 1 else None
    return estimate_size_from_metrics(view, metrics) if metrics else None


def release(*tables: DataFrame) -> None:
    """Delete `materialize` results that are no longer needed. Other DataFrames are ignored."""
    for df in tables:
        if scratch_dir := _scratch_dir_by_df.pop(df, None):
            _remove_scratch_dir(scratch_dir)


def _remove_scratch_dir(scratch_dir: OwnedDirectory) -> None:
    _metrics_by_dir.pop(scratch_dir.name, None)
    scratch_dir.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch data created in a ``with`` block or decorated function when it exits."""
    created_dirs: list[OwnedDirectory] = []
    token = _scoped_dirs.set(created_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for scratch_dir in created_dirs:
            _remove_scratch_dir(scratch_dir)
