"""Test that every query with reference SQL returns exactly the same result as that SQL.

On the edge-case tables, skewed keys are split, broadcasts are disabled, and streams are stopped and
resumed twice. Planning dominates the runtime of queries this small, so several run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tests.limits import disable_broadcasts, lower_skew_thresholds
from weirline.jobs import all_queries, get_reference_sql
from weirline.streaming.replay import MIN_BATCHES

QUERIES_WITH_REFERENCE_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(
    scope="module", params=["small_tables", "awkward_tables", "empty_tables"]
)
def outcomes(request, spark):
    """Yield the tables directory and a future for each query selected to run against it."""
    tables_dir = request.getfixturevalue(request.param)
    is_edge_case = request.param == "awkward_tables"
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = (item.callspec.params for item in selected_tests)
    query_names = [case["name"] for case in cases if case["outcomes"] == request.param]

    def run_query(name: str):
        session = spark.newSession()
        session.conf.set(MIN_BATCHES, "3" if is_edge_case else "1")
        return QUERIES_WITH_REFERENCE_SQL[name](session, tables_dir).toArrow()

    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(4) as pool:
        if is_edge_case:
            lower_skew_thresholds(monkeypatch)
            disable_broadcasts(monkeypatch)
        yield tables_dir, {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(outcomes, name):
    tables_dir, futures = outcomes
    assert_matches_sql(
        futures[name].result(),
        tables_dir,
        get_reference_sql(QUERIES_WITH_REFERENCE_SQL[name]),
    )
