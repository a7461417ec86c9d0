"""Test that window queries read a large backlog in row-limited batches, regardless of compression."""

import pytest

from tests.builders import DAY, make_timestamp, layout, collect_sorted_rows, write_table
from wattloom.operators.averages import HOURLY
from wattloom.operators.messages import parse_means
from wattloom.sources.catalog_files import read_layouts
from wattloom.sources.history import BuildingHistory
from wattloom.sources.topics import read_published_messages
from wattloom.sources.views import register_tables
from wattloom.streaming import ingest, monitors
from wattloom.streaming.job import TO_THE_END, StreamJob

FILE_ROWS = 10
CLOCKS = [f"00:{minute:02d}" for minute in range(15)]
STARTS = [make_timestamp("23:30", -1), make_timestamp("00:00")]


class BacklogHarness:
    """A streaming job and its input topic, with one building per core, each sending values 0-14."""

    def __init__(self, spark, base_dir):
        self.buildings = range(spark.sparkContext.defaultParallelism)
        records = [
            (
                make_timestamp(time_of_day),
                f"{DAY} {time_of_day}:00,{building_id},{gen}".encode(),
            )
            for building_id in self.buildings
            for gen, time_of_day in enumerate(CLOCKS)
        ]
        messages = [(message_id, *record) for message_id, record in enumerate(records)]
        write_table(base_dir / "topic" / "0.parquet", "meter_messages", messages)
        layouts = [layout(building_id) for building_id in self.buildings]
        catalog_path = write_table(
            base_dir / "catalog.parquet", "building_layouts", layouts
        )
        self.job = StreamJob(spark, str(base_dir / "job"), TO_THE_END)
        self.arguments = (self.job, str(base_dir / "topic"), catalog_path)

    def run_in_bounded_batches(self, query_name: str) -> None:
        self.job.run()
        max_batch_rows = max(
            batch.numInputRows for batch in self.job.progress(query_name)
        )
        assert 0 < max_batch_rows <= FILE_ROWS * len(self.buildings)

    def in_every_window(self, *values) -> list[tuple]:
        return [
            (start, building_id, *values)
            for start in STARTS
            for building_id in self.buildings
        ]


@pytest.fixture
def backlog(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wattloom.streaming.inbox._FILE_ROWS", FILE_ROWS, raising=False)
    return BacklogHarness(spark, tmp_path)


def test_means_are_published_from_bounded_batches(spark, backlog):
    topic = ingest.publish_means(*backlog.arguments, HOURLY)
    backlog.run_in_bounded_batches("means")
    means = collect_sorted_rows(
        parse_means(read_published_messages(spark, topic)),
        "window_start",
        "building_id",
        "gen_mean",
    )
    assert means == backlog.in_every_window(7.0)


def test_ingest_computes_averages_in_bounded_batches(backlog):
    averages = ingest.ingest_meter_stream(*backlog.arguments, HOURLY)
    backlog.run_in_bounded_batches("means")
    assert collect_sorted_rows(
        averages.read().drop("window_date")
    ) == backlog.in_every_window(7)


def test_analyst_tables_include_rows_from_all_batches(spark, backlog):
    job, _, catalog_path = backlog.arguments
    averages = ingest.ingest_meter_stream(*backlog.arguments, HOURLY)
    backlog.run_in_bounded_batches("means")
    history = BuildingHistory(spark, job.path("history"))
    register_tables(
        history, averages, read_layouts(spark, catalog_path), [0], "backlog_"
    )
    assert collect_sorted_rows(
        spark.table("backlog_averages")
    ) == backlog.in_every_window(7)
    assert spark.table("backlog_building0").count() == len(CLOCKS)


def test_alerts_are_raised_from_bounded_batches(spark, backlog):
    limits_df = spark.range(len(backlog.buildings)).selectExpr(
        "id AS building_id", "6d AS limit_wh"
    )
    alerts = monitors.detect_overloads(*backlog.arguments, limits_df, HOURLY)
    backlog.run_in_bounded_batches("alerts")
    assert collect_sorted_rows(alerts.read()) == backlog.in_every_window(15, 7.0, 6.0)


def test_batches_stay_bounded_with_layout_additions(backlog, tmp_path):
    addition_rows = [(1, 0, make_timestamp("00:07"), "Sub_1")]
    additions_path = write_table(
        tmp_path / "additions.parquet", "layout_additions", addition_rows
    )
    averages = ingest.ingest_meter_stream(
        *backlog.arguments, HOURLY, additions=additions_path
    )
    backlog.run_in_bounded_batches("means")
    assert collect_sorted_rows(
        averages.read().drop("window_date")
    ) == backlog.in_every_window(7)


def test_messages_are_counted_in_bounded_batches(backlog):
    counts = monitors.window_counts(*backlog.arguments, HOURLY)
    backlog.run_in_bounded_batches("window_counts")
    assert collect_sorted_rows(counts.read()) == backlog.in_every_window(15, 15)
