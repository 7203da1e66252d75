"""Compare every query that has a SQL equivalent against DuckDB, on both realistic and edge-case tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from barcast.queries import catalog
from tests.support import assert_same_rows, collect_rows

QUERIES = catalog()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Yield futures for the selected queries' rows. Queries run concurrently, as such small jobs leave most cores idle."""
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: pool.submit(
                lambda query: collect_rows(query(spark, tables.path)), QUERIES[name]
            )
            for name in SQL_STATEMENTS
            if name in selected_names
        }


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, tables, name):
    expected = tables.rows(SQL_STATEMENTS[name])
    assert expected
    assert_same_rows(results.pop(name).result(), expected)
