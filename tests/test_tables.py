from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error

from tests.builders import (
    make_timestamp,
    make_df,
    layout,
    get_physical_plan,
    reading,
    collect_sorted_rows,
)
from wattloom.operators.catalog import catalog_to_layouts
from wattloom.sources import schemas, workspace
from wattloom.sources.history import (
    BuildingHistory,
    open_history_by_date,
    open_history,
    read_range,
)
from wattloom.sources.tables import Table, make_batch_label, read_rows


def days(spark, *day_and_gen):
    return make_df(
        spark,
        "meter_readings",
        [reading(1, make_timestamp("12:00", d), gen) for d, gen in day_and_gen],
    )


def values(table):
    return [gen for (gen,) in collect_sorted_rows(table.read(), "gen")]


def keep_changes(_, changes):
    return changes


@pytest.fixture
def history(spark, tmp_path):
    return open_history_by_date(spark, str(tmp_path / "history"))


def test_new_table_is_empty_and_has_schema(history):
    assert history.is_new()
    assert dict(history.read().dtypes)["reading_date"] == "date"
    assert values(history) == []


def test_append_is_idempotent_per_label_across_rewrites(spark, history):
    assert history.append(days(spark, (0, 1.0)), "batch-1")
    history.rewrite(lambda df: df)
    assert not history.append(days(spark, (0, 1.0)), "batch-1")
    assert values(history) == [1.0]


def test_upsert_rewrites_only_affected_date_partitions(spark, history):
    history.append(days(spark, (0, 1.0), (1, 2.0)))
    original_files = set(history.read().inputFiles())
    history.upsert(days(spark, (1, 20.0), (2, 30.0)), keep_changes, "batch-1")
    history.upsert(days(spark, (0, 99.0)), keep_changes, "batch-1")

    assert values(history) == [1.0, 20.0, 30.0]
    (unchanged_file,) = original_files & set(history.read().inputFiles())
    assert "reading_date=2024-04-01" in unchanged_file
    assert [
        Path(partition_dir).name for partition_dir in history.replaced_folders()
    ] == ["reading_date=2024-04-02"]
    assert read_rows(spark, history.path, schemas.READINGS).count() == 3


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, history):
    history.append(days(spark, (0, 1.0)))
    failing_df = days(spark, (0, 2.0)).withColumn(
        "gen", raise_error("executor lost").cast("double")
    )
    for write in (history.append, history.replace):
        with pytest.raises(Exception, match="executor lost"):
            write(failing_df, "batch-1")
    assert values(history) == [1.0]
    history.replace(days(spark, (0, 2.0)), "batch-1")
    assert values(history) == [2.0]


def test_rewrite_preserves_reader_snapshots_and_concurrent_appends(spark, history):
    history.append(days(spark, (0, 1.0)))
    snapshot_df = history.read()

    def double_with_concurrent_append(df):
        history.append(days(spark, (0, 5.0)))
        return df.withColumn("gen", col("gen") * 2)

    history.rewrite(double_with_concurrent_append)
    assert values(history) == [2.0, 5.0]
    assert collect_sorted_rows(snapshot_df, "gen") == [(1.0,)]


def test_plain_parquet_directory_is_not_treated_as_empty_table(spark, history):
    days(spark, (0, 1.0)).write.parquet(history.path)
    with pytest.raises(ValueError, match="not a table"):
        history.replace(days(spark, (1, 2.0)))


def test_rows_per_file_can_be_capped(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint", rows_per_file=96)
    table.append(spark.range(200).coalesce(1))
    assert len(table.read().inputFiles()) == 3


def test_read_range_prunes_date_partitions(spark, history):
    history.append(days(spark, (0, 1.0), (1, 2.0), (2, 3.0)))
    # Corrupt the out-of-range partitions so the query fails unless they are pruned.
    for path in Path(history.path).glob("*/reading_date=2024-04-0[13]/*.parquet"):
        path.write_bytes(b"damaged")
    assert collect_sorted_rows(
        read_range(history, make_timestamp("00:00", 1), make_timestamp("00:00", 2)),
        "gen",
    ) == [(2.0,)]


@pytest.mark.parametrize("buckets", [4, 64])
def test_building_table_filters_by_building_and_uses_its_layout_columns(
    spark, tmp_path, buckets
):
    large_id = 2**62 + 1
    rows = [
        reading(b, make_timestamp("00:00"), 1.0, Sub_9=9.0, Sub_10=10.0)
        for b in (1, 2, 3, large_id)
    ]
    BuildingHistory(spark, str(tmp_path), buckets).append(
        make_df(spark, "meter_readings", rows)
    )
    layouts = catalog_to_layouts(
        make_df(
            spark, "building_layouts", [layout(large_id, "Sub_10", "Sub_9"), layout(2)]
        )
    )

    reopened_history = open_history(spark, str(tmp_path))
    assert reopened_history.buckets == buckets
    building_df = reopened_history.building_table(large_id, layouts)
    assert building_df.columns == [
        "reading_ts",
        "building_id",
        "Gen",
        "Sub_10",
        "Sub_9",
    ]
    assert collect_sorted_rows(building_df) == [
        (make_timestamp("00:00"), large_id, 1.0, 10.0, 9.0)
    ]
    assert collect_sorted_rows(reopened_history.building_table(2, layouts)) == [
        (make_timestamp("00:00"), 2, 1.0)
    ]
    assert "PartitionFilters: [isnotnull(bucket" in get_physical_plan(building_df)
    with pytest.raises(LookupError):
        reopened_history.building_table(3, layouts)


def mock_cluster_session(checkpoint_dir):
    """Return a mock SparkSession for a YARN cluster."""
    return SimpleNamespace(
        conf={workspace.CHECKPOINT_SETTING: checkpoint_dir},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_workspace_path_is_under_shared_directory():
    assert workspace.new_workspace_path(
        mock_cluster_session("hdfs:///shared/"), "x"
    ).startswith("hdfs:///shared/w")


def test_cluster_workspace_does_not_fall_back_to_local_directory():
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.new_workspace_path(mock_cluster_session(None), "x")


def test_upsert_skips_batches_older_than_last_committed_batch(spark, history):
    for batch_id, gen in ((0, 1.0), (5_000, 2.0), (0, 3.0), (17, 4.0)):
        history.upsert(
            days(spark, (0, gen)), keep_changes, make_batch_label("writer", batch_id)
        )
    assert values(history) == [2.0]
    assert history.writers() == ["writer"]
