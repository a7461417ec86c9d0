"""Test that join parallelism scales with batch size when the catalog cannot be broadcast."""

import pyarrow.parquet as pq
import pytest

from tests.builders import DAY, make_timestamp, layout, collect_sorted_rows, write_table
from wattloom.operators import skew
from wattloom.plans import streams

N_BUILDINGS = 200
N_MESSAGES = 10_000
MESSAGES_PER_BUILDING = N_MESSAGES // N_BUILDINGS
MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def in_small_tasks(spark, tmp_path, monkeypatch):
    """Run a query with two shuffle partitions and assert each task joins under 25% of messages."""
    monkeypatch.setattr(skew, "TASK_BYTES", 8 << 10)
    monkeypatch.setattr(
        "wattloom.sources.workspace.shared_root", lambda _: str(tmp_path / "work")
    )
    session = spark.newSession()
    for key, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        MAX_PARTITION_BYTES_SETTING: "1g",
    }.items():
        session.conf.set(key, value)
    messages = [
        (n, make_timestamp("00:00"), f"{DAY} 00:00:00,{n % N_BUILDINGS},7".encode())
        for n in range(N_MESSAGES)
    ]
    for table_name, rows in {
        "meter_messages": messages,
        "building_layouts": [layout(n) for n in range(N_BUILDINGS)],
        "layout_additions": [(1, 0, make_timestamp("00:07"), "Sub_1")],
    }.items():
        write_table(tmp_path / f"{table_name}.parquet" / "0.parquet", table_name, rows)

    def run_query(query):
        result_df = query(session, str(tmp_path))
        rows_per_task = [
            pq.read_metadata(path).num_rows
            for path in tmp_path.rglob("taken/*/*/*.parquet")
        ]
        assert sum(rows_per_task) == N_MESSAGES and max(rows_per_task) < N_MESSAGES / 4
        assert session.conf.get(MAX_PARTITION_BYTES_SETTING) == "1g"
        return result_df

    return run_query


def test_ingest_joins_in_small_tasks(in_small_tasks):
    averages_df = in_small_tasks(streams.ingest_meter_stream)
    assert collect_sorted_rows(averages_df, "gen_avg") == [(7,)] * 2 * N_BUILDINGS


def test_analyst_tables_are_built_in_small_tasks(in_small_tasks):
    history_df = in_small_tasks(streams.register_analyst_tables).filter(
        "table_name = 'history'"
    )
    assert (
        collect_sorted_rows(history_df, "n_rows", "total")
        == [(MESSAGES_PER_BUILDING, 7 * MESSAGES_PER_BUILDING)] * N_BUILDINGS
    )


def test_daily_totals_are_aggregated_in_small_tasks(in_small_tasks):
    daily_df = in_small_tasks(streams.ingest_changing_catalog)
    assert daily_df.rdd.getNumPartitions() > 2
    assert (
        collect_sorted_rows(daily_df.filter("n_readings > 0"), "n_readings")
        == [(MESSAGES_PER_BUILDING,)] * N_BUILDINGS
    )


def test_window_counts_join_messages_in_small_tasks(in_small_tasks):
    counts_df = in_small_tasks(streams.stream_window_counts)
    assert (
        collect_sorted_rows(counts_df, "n_messages", "n_values")
        == [(MESSAGES_PER_BUILDING, MESSAGES_PER_BUILDING)] * 2 * N_BUILDINGS
    )
