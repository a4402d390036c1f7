"""Helpers for building small tables and comparing results."""

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from starsift.session import temporary_defaults
from starsift.sources.tables import SCHEMAS, get_table_path

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table. `schema` is a DDL string or the name of an input table."""
    columns = (column.split() for column in SCHEMAS.get(schema, schema).split(","))
    types = {name: _ARROW_TYPES[dtype] for name, dtype in columns}
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing fields with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(data_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write all input tables as Parquet. Tables that aren't provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name),
            get_table_path(str(data_dir), name),
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    return as_tuples(pq.read_table(get_table_path(data_dir, table_name)))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run reference SQL in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(sql))


def as_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(rows, pa.Table):
        return [tuple(row.values()) for row in rows.to_pylist()]
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match, including duplicates, ignoring order. Floats use `tolerance`."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return repr(non_floats), [
            round(value, 5) for value in row if isinstance(value, float)
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual, expected = (
        sorted(as_tuples(rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as the reference SQL result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names, actual.schema
    assert actual.schema.types == expected.schema.types, actual.schema
    assert_same_rows(actual, expected)


def zip_bytes(
    members: Mapping[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text.encode())
    return buffer.getvalue()


def write_files(directory: Path, files: Mapping[str, str | bytes]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of Spark jobs it triggers."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the rows of `df` unchanged and an accumulator of rows read, including rescans."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    """Return the size in bytes of each shuffle file currently on disk."""
    sizes = {}
    for local_dir in spark.sparkContext._jsc.env().blockManager().getLocalDiskDirs():
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` with shuffle cleanup disabled and return the size of its shuffle files."""
    existing_files = get_shuffle_file_sizes(spark)
    no_cleanup_conf = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false"
    }
    with temporary_defaults(spark, no_cleanup_conf):
        action()
    return sum(
        size
        for file, size in get_shuffle_file_sizes(spark).items()
        if file not in existing_files
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
