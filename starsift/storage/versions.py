"""Publish a set of Parquet tables atomically.

Each run writes to a new subdirectory and commits it by writing a completion marker last::

    split/v00000001-5f3a9c1e/{train,validation,_COMPLETE}
    split/v00000002-b07d44a2/train                          <- incomplete; readers ignore it

Readers use the latest complete version. A rerun therefore supersedes the previous result without
overwriting, renaming or deleting anything that another job may be reading.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift.session import run_concurrently
from starsift.storage import files

_COMPLETE_MARKER = "COMPLETE"
_VERSION_NAME_PATTERN = re.compile(r"v(\d{8,})-[0-9a-f]{8}")


@dataclass(frozen=True)
class Version:
    """The set of tables written by one job run."""

    spark: SparkSession
    folder: str
    name: str
    # Schemas of tables written through this instance, cached to avoid a schema inference job.
    _schemas: dict[str, StructType] = field(
        default_factory=dict, compare=False, repr=False
    )

    @property
    def number(self) -> int:
        return int(_VERSION_NAME_PATTERN.fullmatch(self.name)[1])

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    def read(self, table_name: str) -> DataFrame:
        """Read a table from this version."""
        reader = self.spark.read
        schema = self._schemas.get(table_name)
        return (reader.schema(schema) if schema else reader).parquet(
            f"{self.path}/{table_name}"
        )

    def read_all(self, table_names: Iterable[str]) -> dict[str, DataFrame]:
        """Read several tables from this version concurrently."""
        return run_concurrently(
            self.spark, {name: partial(self.read, name) for name in table_names}
        )

    def has(self, table_name: str) -> bool:
        """Return whether this version contains the table."""
        return files.exists(self.spark, f"{self.path}/{table_name}")

    def write(self, table_name: str, df: DataFrame) -> DataFrame:
        """Write a table and return it as read back from storage."""
        df.write.parquet(f"{self.path}/{table_name}")
        self._schemas[table_name] = df.schema
        return self.read(table_name)

    def write_all(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently. Each is a DataFrame or a callable returning one."""

        def write_table(name: str) -> DataFrame:
            source = tables[name]
            return self.write(
                name, source if isinstance(source, DataFrame) else source()
            )

        return run_concurrently(
            self.spark, {name: partial(write_table, name) for name in tables}
        )

    def mark(self, label: str) -> None:
        """Write a marker file to record metadata about this version, such as its input."""
        files.touch(self.spark, f"{self.path}/_{label}")

    def is_marked(self, label: str) -> bool:
        """Return whether `mark` has written a marker file for this label."""
        return files.exists(self.spark, f"{self.path}/_{label}")


def _list_versions_newest_first(spark: SparkSession, folder: str) -> list[Version]:
    names = filter(
        _VERSION_NAME_PATTERN.fullmatch, files.list_child_names(spark, folder)
    )
    versions = [Version(spark, folder, name) for name in names]
    return sorted(
        versions, key=lambda version: (version.number, version.name), reverse=True
    )


def find_latest_version(spark: SparkSession, folder: str) -> Version | None:
    """Return the latest complete version, or None if there is none."""
    return next(
        (
            v
            for v in _list_versions_newest_first(spark, folder)
            if v.is_marked(_COMPLETE_MARKER)
        ),
        None,
    )


def find_versions_by_number(
    spark: SparkSession, folder: str, numbers: Iterable[int]
) -> list[Version]:
    """Return one complete version for each version number, skipping numbers that have none."""
    remaining, matches = set(numbers), []
    for version in _list_versions_newest_first(spark, folder) if remaining else ():
        if version.number in remaining and version.is_marked(_COMPLETE_MARKER):
            remaining.remove(version.number)
            matches.append(version)
    return matches


def get_latest_version(spark: SparkSession, folder: str) -> Version:
    """Return the latest complete version, or raise `FileNotFoundError` if there is none."""
    version = find_latest_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return version


@contextmanager
def publish(
    spark: SparkSession, folder: str, number: int | None = None
) -> Iterator[Version]:
    """Yield a new version, which is committed only if the block exits without an error."""
    if number is None:
        previous = find_latest_version(spark, folder)
        number = previous.number + 1 if previous else 1
    version = Version(spark, folder, f"v{number:08d}-{uuid4().hex[:8]}")
    yield version
    version.mark(_COMPLETE_MARKER)


@contextmanager
def publish_beside(main: Version, folder: str) -> Iterator[Version]:
    """Yield a version named like `main` in another directory, for tables with other consumers."""
    version = Version(main.spark, folder, main.name)
    if files.qualify_path(main.spark, version.path) == files.qualify_path(
        main.spark, main.path
    ):
        raise ValueError(f"{folder} must be a folder of its own")
    yield version
    version.mark(_COMPLETE_MARKER)


def publish_if_absent(
    spark: SparkSession, folder: str, write_fn: Callable[[Version], None]
) -> Version:
    """Return the latest complete version, publishing one with `write_fn` if none exists."""
    version = find_latest_version(spark, folder)
    if version is None:
        with publish(spark, folder) as version:
            write_fn(version)
    return version
