"""Check that each built-in query returns the same rows as its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.catalogue import QUERIES, STATEMENTS
from tests.support import LARGE_SCALE_CONF, assert_same_rows, collect_rows, run_sql

CASES = [
    *(("sample", name) for name in STATEMENTS),
    *(("awkward", name) for name in STATEMENTS),
    *(("empty", name) for name in QUERIES),
]


def _assert_query_matches_sql(session, tables: str, data_dir: str, name: str) -> None:
    result_df = QUERIES[name](session, data_dir)
    if name not in STATEMENTS:
        assert collect_rows(result_df) == []
        return
    columns, expected = run_sql(STATEMENTS[name], data_dir)
    assert (
        expected or tables == "empty"
    ), "the tables should give the query something to return"
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases concurrently, since query planning dominates runtime on small tables."""
    large_scale_session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        large_scale_session.conf.set(key, value)
    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    pool, futures = ThreadPoolExecutor(5), {}
    for tables, name in (item.callspec.params.values() for item in selected_items):
        session = large_scale_session if tables == "awkward" else spark
        data_dir = request.getfixturevalue(f"{tables}_dir")
        futures[tables, name] = pool.submit(
            _assert_query_matches_sql, session, tables, data_dir, name
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(checks, tables, name):
    checks[tables, name].result()
