"""Check that corpus queries return the same schema and rows as their reference SQL, where it exists."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starsift.llm import queries, queries_sql
from starsift.llm.corpus import SCHEMAS
from tests.support import make_arrow_table, as_tuples, assert_same_rows

TABLES = ("documents", "pages", "benchmark")


@pytest.fixture(scope="module")
def corpus_dir(small_dir, tmp_path_factory) -> str:
    """Copy the provided tables, adding duplicates with new IDs and a row that is null except for its ID."""
    data_dir = tmp_path_factory.mktemp("corpus")
    for name in TABLES:
        rows = as_tuples(pq.read_table(f"{small_dir}/{name}.parquet"))
        duplicates = [(10**6 + i, *rows[i % 7][1:]) for i in range(20)]
        extended_table = make_arrow_table([*rows, *duplicates, (-1,)], SCHEMAS[name])
        pq.write_table(extended_table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "name", ["url_filter", "exact_dedup", "warc_archives", "lexical_search"]
)
def test_query_matches_reference_sql(spark, corpus_dir, name):
    with duckdb.connect() as connection:
        for view in TABLES:
            connection.execute(
                f"CREATE VIEW {view} AS FROM '{corpus_dir}/{view}.parquet'"
            )
        expected = pa.table(connection.sql(getattr(queries_sql, name.upper())))
    actual = getattr(queries, name)(spark, corpus_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
