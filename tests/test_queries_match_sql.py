"""Test that every query with a reference SQL statement returns the same result as that statement."""

from functools import partial

import pytest

from tests.comparing import assert_same_rows, run_reference_query, computed_ahead
from voltfare.queries import catalog, definitions
from voltfare.sources import scratch

QUERIES_WITH_SQL = {
    name: query
    for name, query in catalog.discover_queries().items()
    if name in definitions.names()
}
UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def assert_scalable_plan(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [node for node in UNSCALABLE_NODES if node in plan]
    return df


def checked_for_scale(query, spark, folder):
    return assert_scalable_plan(query(spark, folder))


@pytest.fixture(scope="module", autouse=True)
def check_every_stored_step():
    """Check each intermediate DataFrame's plan before materialization truncates its lineage."""
    original_store = scratch._store
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            scratch,
            "_store",
            lambda df, *args, **kwargs: original_store(
                assert_scalable_plan(df), *args, **kwargs
            ),
        )
        yield


@pytest.fixture(scope="module", params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(spark, folder):
    jobs = {
        name: partial(checked_for_scale, query, spark, folder)
        for name, query in QUERIES_WITH_SQL.items()
    }
    with computed_ahead(jobs) as get_result:
        yield get_result


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(result_of, folder, name):
    actual = result_of(name)
    expected = run_reference_query(name, folder)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
