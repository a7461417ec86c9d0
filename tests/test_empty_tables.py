"""Check that every query returns its documented columns and no non-null values on empty input."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.builders import write_table
from wattloom.plans.registry import QUERIES
from wattloom.sources.dataset import TABLES

QUERY_DOCS = Path(__file__).parent.parent.joinpath("docs", "queries.md").read_text()
DOCUMENTED_COLUMNS = dict(
    re.findall(r"^\| `(\w+)` \|.*\| (.*) \|$", QUERY_DOCS, re.MULTILINE)
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        write_table(data_dir / f"{table}.parquet", table, [])
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(lambda query: query(spark, str(data_dir)).toArrow(), query)
        for name, query in QUERIES.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_documented_columns_and_no_values(results, name):
    result = results[name].result()
    assert ", ".join(result.schema.names) == DOCUMENTED_COLUMNS[name]
    assert all(column.null_count == len(column) for column in result.columns)
