"""Task count scales with input size, so that the data per task stays bounded."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    assert_true,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
)

from tests.builders import collect_sorted_rows
from wattloom.analytics.energy import percentile_limits
from wattloom.analytics.quality import reconcile
from wattloom.jobs import maintenance, storage
from wattloom.operators import skew
from wattloom.sources.history import open_history_by_date

N_ROWS = 40_000
MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def session(spark):
    """A session configured to read a whole file in one task, as on a busy cluster."""
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_SETTING, "1g")
    return session


def readings(session, n_partitions: int):
    return session.range(0, N_ROWS, 1, n_partitions).selectExpr(
        "id % 100 AS building_id",
        "timestamp_seconds(id) AS reading_ts",
        "timestamp_seconds(id) AS arrival_ts",
        "double(hash(id)) AS gen",
    )


def test_route_by_building_writes_one_file_per_bucket(session, tmp_path):
    history = storage.route_by_building(readings(session, 5), str(tmp_path))
    output_files = list(tmp_path.rglob("*.parquet"))
    assert len(output_files) == history.buckets
    assert sum(pq.read_metadata(path).num_rows for path in output_files) == N_ROWS


@pytest.fixture
def in_small_splits(session, tmp_path, monkeypatch):
    """Parquet-backed readings that raise if a single task reads more than half of the rows."""
    monkeypatch.setattr(skew, "TASK_BYTES", 64 << 10, raising=False)
    path = str(tmp_path / "readings")
    readings(session, 1).write.option("parquet.block.size", 32 << 10).parquet(path)
    row_offset = monotonically_increasing_id() % 2**33
    return session.read.parquet(path).filter(
        isnull(assert_true(row_offset < N_ROWS // 2))
    )


def test_reconcile_uses_small_input_splits(session, in_small_splits):
    result = reconcile(in_small_splits, in_small_splits)
    assert collect_sorted_rows(result, "building_id", "n_equal") == [
        (n, N_ROWS // 100) for n in range(100)
    ]
    assert session.conf.get(MAX_PARTITION_BYTES_SETTING) == "1g"


def test_shuffle_partitions_increase_only_when_input_size_is_known(
    session, in_small_splits
):
    config_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    with skew.bounded_tasks(in_small_splits):
        assert int(session.conf.get(config_key)) > 8
    with skew.bounded_tasks(
        session.createDataFrame(session.sparkContext.emptyRDD(), "id long")
    ):
        assert session.conf.get(config_key, None) is None


def test_upsert_uses_small_input_splits(session, in_small_splits, tmp_path):
    history = open_history_by_date(session, str(tmp_path / "history"))
    for _ in ("into a new table", "into a stored one"):
        maintenance.upsert_readings(history, in_small_splits)
        assert history.read().count() == N_ROWS
    assert session.conf.get(MAX_PARTITION_BYTES_SETTING) == "1g"


def test_skewed_building_is_ranked_in_more_tasks_than_shuffle_partitions(
    session, in_small_splits, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "wattloom.sources.workspace.shared_root", lambda _: str(tmp_path / "work")
    )
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    stored = session.read.parquet(str(tmp_path / "readings"))
    skewed = stored.withColumns(
        {"building_id": lit(1), "gen": col("reading_ts").cast("double")}
    )
    assert collect_sorted_rows(percentile_limits(skewed, 99)) == [
        (1, N_ROWS * 99 // 100 - 1)
    ]
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in (tmp_path / "work").rglob("*.parquet")
    ]
    assert sum(row_counts) == N_ROWS and max(row_counts) < N_ROWS // 2
