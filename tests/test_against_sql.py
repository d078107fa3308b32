"""Check that each query matches its reference SQL run in DuckDB, where one exists, and that every
query handles empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tallylake.errors import NoInputError
from tallylake.reports import snapshot_queries
from tests.comparison import assert_matches_sql

QUERIES = snapshot_queries()
QUERIES_REQUIRING_ROWS = ("silver_full_load", "bronze_quality_gate")


def get_reference_sql(name):
    module = import_module(QUERIES[name].__module__.replace(".queries", ".sql"))
    return getattr(module, name.upper(), None)


CASES = [
    *[
        (name, rows)
        for rows in ("usual", "odd")
        for name in QUERIES
        if get_reference_sql(name)
    ],
    *[(name, "empty") for name in QUERIES],
]


def check(spark, name, rows, snapshot):
    if rows != "empty":
        assert_matches_sql(
            QUERIES[name](spark, snapshot), snapshot, get_reference_sql(name)
        )
    elif name in QUERIES_REQUIRING_ROWS:
        with pytest.raises(NoInputError):
            QUERIES[name](spark, snapshot)
    else:
        assert QUERIES[name](spark, snapshot).collect() == []


@pytest.fixture(scope="module")
def outcomes(request, spark, snapshots):
    """Yield a future per selected case, run concurrently as one case leaves most cores idle."""
    tests = [test for test in request.session.items if test.parent is request.node]
    selected_cases = [test.callspec.params for test in tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["rows"]): pool.submit(
            check, spark, case["name"], case["rows"], snapshots[case["rows"]]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "rows"), CASES)
def test_query(outcomes, name, rows):
    outcomes[name, rows].result()
