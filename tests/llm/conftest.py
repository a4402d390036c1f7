"""Fixtures for the corpus tests."""

from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest

from tests.support import session_settings


@pytest.fixture(scope="session")
def small_texts(small_dir) -> list[tuple[int, str]]:
    """Return the ``(doc_id, text)`` pairs of the smallest provided corpus."""
    columns = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    return list(zip(columns["doc_id"], columns["text"]))


@pytest.fixture
def uncoalesced(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so small shuffles keep many partitions, as at full scale."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
