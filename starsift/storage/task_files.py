"""Read and write binary files on shared storage from Spark tasks, using PyArrow file systems.

A location is a fully qualified path as returned by Spark. Unlike a URI, it is not percent-encoded.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext

from starsift.session import register_pickle_by_value
from starsift.storage.task_paths import resolve_uri

register_pickle_by_value(__name__)

_BUFFER_BYTES = 1 << 20


def get_part_file_name(suffix: str) -> str:
    """Return a part file name that is stable across task attempts and sorts by partition id."""
    return f"part-{TaskContext.get().partitionId():07d}{suffix}"


@contextmanager
def creating(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to `name` on success.

    A failed task attempt leaves at most a hidden file, and a retry overwrites the earlier output.
    """
    file_system, path = _resolve_location(folder)
    temp_path = f"{path}/.{name}.{uuid4().hex}"
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
        yield file
    file_system.move(temp_path, f"{path}/{name}")


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    file_system, path = _resolve_location(location)
    return file_system.open_input_file(path)


def _resolve_location(location: str) -> tuple[FileSystem, str]:
    return resolve_uri(quote(location, safe=":/@"))
