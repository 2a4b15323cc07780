"""Tests that each query with a SQL definition matches that definition's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from postroom.catalog import get_named_queries, get_sql_definitions
from tests.samples import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    create_duckdb_connection,
    collect_ordered_rows,
)

QUERIES = get_named_queries()
DEFINITIONS = get_sql_definitions()


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the columns and rows of each selected test's query.

    Planning dominates the runtime of small queries, so several run concurrently. Queries on the
    `awkward` snapshot use the large-scale code paths.
    """
    large_scale_session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        large_scale_session.conf.set(key, value)

    def run_query(name, session, snapshot_dir):
        result = QUERIES[name](session, snapshot_dir)
        return result.columns, collect_ordered_rows(result)

    pool, futures = ThreadPoolExecutor(4), {}
    for test in request.session.items:
        if test.module is request.module:
            name, snapshot = (
                test.callspec.params["name"],
                test.callspec.params["snapshot"],
            )
            session = large_scale_session if snapshot == "awkward" else spark
            snapshot_dir = request.getfixturevalue(snapshot)
            futures[name, snapshot] = pool.submit(
                run_query, name, session, snapshot_dir
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", ["archive", "awkward", "empty"])
@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(request, results, name, snapshot):
    db = create_duckdb_connection(request.getfixturevalue(snapshot))
    expected = db.sql(DEFINITIONS[name])
    is_sorted = DEFINITIONS[name].splitlines()[-1].startswith("ORDER BY")
    columns, actual = results[name, snapshot].result()
    assert columns == expected.columns
    assert_same_rows(actual, expected.fetchall(), ordered=is_sorted)
    assert actual or snapshot == "empty"


@pytest.mark.parametrize("snapshot", ["empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name not in DEFINITIONS])
def test_query_without_sql_definition_returns_no_rows_for_empty_input(
    results, name, snapshot
):
    _, actual = results[name, snapshot].result()
    assert actual == []
