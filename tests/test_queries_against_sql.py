"""Check that every query with reference SQL exactly matches the result of running that SQL in DuckDB."""

import inspect
from importlib import import_module

import pytest

from tests.support import assert_same_table, run_sql

QUERY_MODULES = (
    "sales",
    "labels",
    "features",
    "profiles",
    "outliers",
    "scores",
    "streams",
    "steps",
)


def get_query_sql_pairs(module):
    """Yield each query in a module with the constant of the same name from its ``_sql`` module."""
    queries = import_module(f"kinscore.queries.{module}")
    sql = import_module(f"kinscore.queries.{module}_sql")
    for name, function in inspect.getmembers(queries, inspect.isfunction):
        is_query = (
            function.__module__ == queries.__name__
            and "data_dir" in inspect.signature(function).parameters
        )
        if is_query and hasattr(sql, name.upper()):
            yield function, getattr(sql, name.upper())


SQL_BY_QUERY = {
    query: sql for module in QUERY_MODULES for query, sql in get_query_sql_pairs(module)
}


@pytest.mark.parametrize("source", ["sample", "odd", "empty"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(query, source, result, folders):
    assert_same_table(result, run_sql(SQL_BY_QUERY[query], folders[source]))
