"""Check that every query with reference SQL returns the same columns and rows as that SQL."""

import importlib
import importlib.util

import pytest

from starsift.plans.index import discover_queries
from tests.support import assert_matches_sql


def _queries_with_sql() -> list:
    cases = []
    for name, query in discover_queries().items():
        module = f"{query.__module__}_sql"
        if importlib.util.find_spec(module):
            sql = getattr(importlib.import_module(module), name.upper(), None)
            if sql:
                cases.append(
                    pytest.param(sql, id=name, marks=pytest.mark.runs(query, "odd_dir"))
                )
    return cases


@pytest.mark.parametrize("sql", _queries_with_sql())
def test_query_matches_reference_sql_on_edge_case_tables(result, sql, odd_dir):
    assert_matches_sql(result, sql, odd_dir)
