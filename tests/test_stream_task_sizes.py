"""Tests that streaming tasks stay small even when the session's advisory partition size is large."""

import pyarrow.parquet as pq
import pytest

from tests.builders import DAY, make_timestamp, layout, collect_sorted_rows, write_table
from wattloom.operators import skew
from wattloom.plans import streams
from wattloom.streaming import job

N_MESSAGES = 20_000
ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def session(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "wattloom.sources.workspace.shared_root", lambda _: str(tmp_path / "work")
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(ADVISORY_PARTITION_SIZE_SETTING, "1g")
    return session


def patch_task_bytes(monkeypatch, n_bytes: int) -> None:
    for module in (skew, job):
        monkeypatch.setattr(module, "TASK_BYTES", n_bytes, raising=False)


def write_topic(data_dir, n_buildings: int) -> str:
    messages = [
        (
            n,
            make_timestamp("00:00"),
            f"{DAY} 00:00:00.{n:06d},{n % n_buildings},7".encode(),
        )
        for n in range(N_MESSAGES)
    ]
    layouts = [layout(n) for n in range(n_buildings)]
    for table, rows in {
        "meter_messages": messages,
        "building_layouts": layouts,
    }.items():
        write_table(data_dir / f"{table}.parquet" / "0.parquet", table, rows)
    return str(data_dir)


def rows_per_file(base_dir, pattern: str) -> list[int]:
    return [pq.read_metadata(path).num_rows for path in base_dir.rglob(pattern)]


def test_single_day_of_history_is_sorted_in_small_partitions(
    session, tmp_path, monkeypatch
):
    patch_task_bytes(monkeypatch, 32 << 10)
    profile_df = streams.register_analyst_tables(session, write_topic(tmp_path, 200))
    rows_per_building = N_MESSAGES // 200
    history_profile_df = profile_df.filter("table_name = 'history'")
    assert (
        collect_sorted_rows(history_profile_df, "n_rows", "total")
        == [(rows_per_building, 7 * rows_per_building)] * 200
    )
    file_row_counts = rows_per_file(tmp_path, "history/**/*.parquet")
    assert sum(file_row_counts) == N_MESSAGES and max(file_row_counts) < N_MESSAGES / 4
    assert session.conf.get(ADVISORY_PARTITION_SIZE_SETTING) == "1g"


def test_hot_key_join_partitions_scale_with_batch_size(session, tmp_path, monkeypatch):
    patch_task_bytes(monkeypatch, 2 << 10)
    counts_df = streams.stream_window_counts(session, write_topic(tmp_path, 1))
    assert (
        collect_sorted_rows(counts_df, "n_messages", "n_values")
        == [(N_MESSAGES, N_MESSAGES)] * 2
    )
    file_row_counts = rows_per_file(tmp_path, "taken/*/*/*.parquet")
    assert sum(file_row_counts) == N_MESSAGES and max(file_row_counts) < N_MESSAGES / 32
