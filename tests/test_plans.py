"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest

from tests.builders import get_physical_plan
from wattloom.plans.registry import QUERIES

REPORT_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.endswith((".quality", ".energy", ".steps"))
]


@pytest.fixture
def plan_of(spark, small_data):
    return lambda name: get_physical_plan(QUERIES[name](spark, small_data))


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_reports_avoid_cross_joins_and_row_wise_python_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan_of(name)
    )


def test_hopping_mean_uses_pruning_pushdown_partial_agg_and_one_shuffle(plan_of):
    plan = plan_of("hopping_mean")
    assert (
        "ReadSchema: struct<building_id:bigint,reading_ts:timestamp,gen:double>" in plan
    )
    assert "GreaterThan(gen" in plan
    assert "partial_avg" in plan
    assert plan.count("Exchange") == 1


def test_payload_is_split_once_and_unused_submeters_are_pruned(plan_of):
    plan = plan_of("mean_by_building")
    assert plan.count("split(") == 1
    assert "arrays_zip" not in plan


def test_splitting_wide_lines_needs_no_shuffle(plan_of):
    assert "Exchange hashpartitioning" not in plan_of("split_archive_by_building")


def test_rank_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan_of("top_consumers"))


@pytest.mark.parametrize("name", ["coincident_peak", "top_consumers"])
def test_reused_slot_loads_are_scanned_once(spark, small_data, name):
    result_df = QUERIES[name](spark, small_data)
    result_df.collect()
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1
