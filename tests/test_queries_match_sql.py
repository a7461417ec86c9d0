"""Test that every query with reference SQL returns the same rows as DuckDB.

To cover both join strategies, the shared dataset runs with broadcast joins and the edge-case
("awkward") dataset runs without them.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, run_sql, get_reference_sql
from wattloom.plans.registry import QUERIES

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.fixture(scope="module")
def outcomes(request, spark, without_broadcast, small_data, awkward_data):
    """Run the selected cases concurrently, since Spark overhead dominates on data this small."""
    setups = {
        "shared": (spark, small_data),
        "awkward": (without_broadcast, awkward_data),
    }

    def run_case(name: str, tables: str):
        session, data_dir = setups[tables]
        return QUERIES[name](session, data_dir).toArrow(), run_sql(
            get_reference_sql(QUERIES[name]), data_dir
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["shared", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(outcomes, name, tables):
    assert_same_rows(*outcomes[name, tables].result())
