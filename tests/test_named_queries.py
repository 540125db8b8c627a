"""Test the named queries against their reference SQL and on empty tables."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pytest

from tests.support import (
    SQL,
    assert_same_rows,
    expected,
    get_physical_plan,
    plans_of_writes,
)
from tillwise.plans.catalog import named_queries

QUERIES = named_queries()
UNSCALABLE_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")
# The queries whose plans differ most once tables are too large to broadcast or to sort in one task.
SIZE_DEPENDENT_QUERIES = [
    "load_rejects",
    "check_primary_keys",
    "category_by_segment",
    "rfm_ranks",
    "rfm_segments_ntile",
    "rfm_segments_by_city",
    "revenue_concentration_curve",
    "campaign_audiences",
    "refresh_rfm_features",
    "stream_high_value_alerts",
]


@pytest.fixture(scope="module")
def outcomes(spark, request) -> dict:
    """Map each selected test case to a future holding its DataFrame and collected rows.

    The ``writes`` entry holds the plans of all writes. Cases run concurrently to save time.
    """

    def run_query(name: str, data_dir: str):
        result_df = QUERIES[name](spark, data_dir)
        return result_df, result_df.toArrow()

    query_tests = (
        test
        for test in request.session.items
        if {"outcomes", "name"} <= {*test.fixturenames}
    )
    cases = [test.callspec.params for test in query_tests]
    with plans_of_writes() as writes, ThreadPoolExecutor(4) as pool:
        return {"writes": writes} | {
            (name, data): pool.submit(run_query, name, request.getfixturevalue(data))
            for name, data in map(itemgetter("name", "data"), cases)
        }


@pytest.mark.parametrize("data", ["small_data", "odd_data", "empty_data"])
@pytest.mark.parametrize("name", SQL)
def test_matches_reference_sql(outcomes, request, name, data):
    result_df, rows = outcomes[name, data].result()
    assert not UNSCALABLE_OPERATORS.search(get_physical_plan(result_df))
    assert_same_rows(rows, expected(request.getfixturevalue(data), name))


def test_intermediate_writes_avoid_cross_joins_and_python_udfs(outcomes):
    assert [
        plan for _, plan in outcomes["writes"] if UNSCALABLE_OPERATORS.search(plan)
    ] == []


@pytest.mark.parametrize("data", ["empty_data"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name not in SQL])
def test_runs_on_empty_tables(outcomes, name, data):
    _, rows = outcomes[name, data].result()
    if name == "load_and_report":
        assert (
            rows["row_count"].to_pylist()
            == rows["control_total"].to_pylist()
            == [0] * 10
        )
    elif name == "publish_dashboard_data":
        assert rows.select(["panel", "y"]).to_pylist() == [{"panel": 1, "y": 0}] * 5
    else:
        assert rows.num_rows == 0
