"""Streaming tests across multiple micro-batches, including restarts and failure recovery."""

import threading
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.builders import DAY, make_timestamp, layout, collect_sorted_rows, write_table
from wattloom.analytics.energy import percentile_limits
from wattloom.operators.averages import HOURLY, Windows, windowed_mean
from wattloom.operators.messages import valid_readings
from wattloom.operators.reshape import unpivot_meters
from wattloom.sources.catalog_files import read_layouts
from wattloom.sources.history import BuildingHistory, read_range
from wattloom.sources.tables import Table
from wattloom.sources.topics import read_published_messages
from wattloom.streaming import event_time, ingest, monitors
from wattloom.streaming.job import TO_THE_END, RunMode, StreamJob


class Topic:
    """A file-backed test topic that writes one Parquet file per send."""

    def __init__(self, base_dir):
        self.folder, self.sent = base_dir / "topic", 0
        self.folder.mkdir()
        catalog = [layout(1), layout(2)]
        self.source = (
            str(self.folder),
            write_table(base_dir / "catalog.parquet", "building_layouts", catalog),
        )

    def send(
        self, gen_by_event_time: dict, arrival: str | None = None, building_id: int = 1
    ):
        rows = []
        for time_of_day, gen in gen_by_event_time.items():
            self.sent += 1
            payload = f"{DAY} {time_of_day}:00,{building_id},{gen}".encode()
            rows.append((self.sent, make_timestamp(arrival or time_of_day), payload))
        write_table(self.folder / f"{self.sent}.parquet", "meter_messages", rows)


@pytest.fixture
def topic(tmp_path):
    return Topic(tmp_path)


def run_and_get_new_rows(job, table, *columns):
    """Run the job and return the rows that this run adds to the table."""
    before = collect_sorted_rows(table.read(), *columns)
    job.run()
    after = collect_sorted_rows(table.read(), *columns)
    for row in before:
        after.remove(row)
    return after


def test_windows_close_once_and_lateness_is_evaluated_per_window(
    spark, topic, tmp_path, caplog
):
    job = StreamJob(spark, str(tmp_path / "job"), RunMode(delay=0))
    window_means = event_time.stream_closed_window_means(job, *topic.source, HOURLY)

    def send_and_run(readings, arrival=None):
        topic.send(readings, arrival)
        return run_and_get_new_rows(
            job, window_means, "window_start", "n_values", "gen_mean"
        )

    assert send_and_run({"00:00": 10, "00:15": 20}) == []
    assert send_and_run({"01:10": 30}) == [
        (make_timestamp("23:30", -1), 2, 15.0),
        (make_timestamp("00:00"), 2, 15.0),
    ]
    assert send_and_run({"00:45": 100, "00:05": 999, "23:00": 1}, arrival="01:20") == []
    assert caplog.text.count("came after their window closed") == 1
    assert send_and_run({"03:00": 0}) == [
        (make_timestamp("00:30"), 2, 65.0),
        (make_timestamp("01:00"), 1, 30.0),
    ]


def test_stream_matches_batch_with_unaligned_window_period_and_offset(
    spark, topic, tmp_path
):
    windows = Windows(size=3_001, period=701, offset=13)
    topic.send({"00:00": 10, "00:15": 20, "02:07": 5})
    job = StreamJob(spark, str(tmp_path / "job"), TO_THE_END)
    window_means = event_time.stream_closed_window_means(job, *topic.source, windows)
    job.run()

    topic_path, catalog_path = topic.source
    readings_df = valid_readings(
        read_published_messages(spark, topic_path), read_layouts(spark, catalog_path)
    )
    assert collect_sorted_rows(window_means.read()) == collect_sorted_rows(
        windowed_mean(readings_df, windows)
    )


def test_panes_accumulate_and_expired_window_state_is_evicted(spark, topic, tmp_path):
    job = StreamJob(spark, str(tmp_path / "job"))
    panes = event_time.tumbling_panes(job, *topic.source)

    def send_and_run(readings, arrival=None):
        topic.send(readings, arrival)
        return run_and_get_new_rows(
            job, panes, "window_start", "pane_no", "timing", "n_values", "gen_mean"
        )

    first_window = make_timestamp("00:00")
    second_window = make_timestamp("01:00")
    assert send_and_run({"00:00": 10, "00:15": 20, "00:30": 30}) == [
        (first_window, 1, "early", 2, 15.0)
    ]
    assert send_and_run({"01:10": 1}) == [(first_window, 2, "on_time", 3, 20.0)]
    late_readings = {f"00:0{n}": 30 + 10 * n for n in range(1, 6)}
    assert send_and_run(late_readings, arrival="01:15") == [
        (first_window, 3, "late", 7, 40.0)
    ]
    assert send_and_run({"01:40": 3}) == [
        (first_window, 4, "final", 8, 45.0),
        (second_window, 1, "early", 2, 2.0),
    ]
    assert send_and_run({"00:58": 999, "00:59": 999}) == []
    assert collect_sorted_rows(
        job.table("open_windows", "window_start timestamp").read()
    ) == [(second_window,)]


def test_inactivity_is_logged_on_detection_and_on_recovery(spark, topic, tmp_path):
    job = StreamJob(spark, str(tmp_path / "job"))
    inactivity_log = monitors.detect_silent_buildings(job, *topic.source)

    def send_and_run(time_of_day, building_id):
        topic.send({time_of_day: 1}, building_id=building_id)
        return run_and_get_new_rows(job, inactivity_log)

    topic.send({"00:00": 1}, building_id=2)
    assert send_and_run("00:50", 1) == []
    assert send_and_run("00:51", 1) == [(2, make_timestamp("00:00"), None)]
    assert send_and_run("01:00", 1) == []
    assert send_and_run("00:05", 1) == []
    assert send_and_run("01:10", 2) == [
        (2, make_timestamp("00:00"), make_timestamp("01:10"))
    ]
    assert collect_sorted_rows(monitors.silences(inactivity_log.read())) == [
        (2, make_timestamp("00:00"), make_timestamp("01:10"))
    ]


def test_meter_can_be_added_mid_stream(spark, topic, tmp_path):
    additions_dir = tmp_path / "additions"
    write_table(additions_dir / "0.parquet", "layout_additions", [])
    job = StreamJob(spark, str(tmp_path / "job"))
    history = ingest.store_history(job, *topic.source, str(additions_dir))
    topic.send({"00:00": "1"})
    job.run()
    write_table(
        additions_dir / "1.parquet",
        "layout_additions",
        [(1, 1, make_timestamp("00:10"), "Sub_4")],
    )
    topic.send({"00:05": "2,20", "00:15": "3,30"})
    job.run()

    layouts = read_layouts(spark, topic.source[1], str(additions_dir))
    assert collect_sorted_rows(history.building_table(1, layouts), "Gen", "Sub_4") == [
        (1.0, None),
        (3.0, 30.0),
    ]
    assert collect_sorted_rows(ingest.open_rejects_table(job).read(), "reason") == [
        ("too_many_fields",)
    ]


def test_live_job_closes_windows_on_heartbeat(spark, topic, tmp_path):
    job_dir = str(tmp_path / "job")
    job = StreamJob(
        spark,
        job_dir,
        RunMode(interval="200 milliseconds", clock=make_timestamp("00:20")),
    )
    means_topic = ingest.publish_means(job, *topic.source, HOURLY)
    topic.send({"00:00": 10.9, "00:15": 11.9})
    StreamJob(spark, job_dir).heartbeat(make_timestamp("00:31"))

    job_thread = threading.Thread(target=job.run)
    job_thread.start()
    deadline = time.monotonic() + 120
    while (
        read_published_messages(spark, means_topic).isEmpty()
        and time.monotonic() < deadline
    ):
        time.sleep(0.2)
    job.stop()
    job_thread.join()
    assert collect_sorted_rows(
        read_published_messages(spark, means_topic), "payload"
    ) == [(b"2024-03-31 23:30:00,1,10.5",)]


def test_job_cannot_resume_after_final_run(spark, topic, tmp_path):
    job = StreamJob(spark, str(tmp_path / "job"), TO_THE_END)
    counts = monitors.window_counts(job, *topic.source)
    job.run()
    assert counts.read().isEmpty()
    with pytest.raises(ValueError, match="final run"):
        StreamJob(spark, str(tmp_path / "job")).run()


class FaultInjectingJob(StreamJob):
    """A job that fails once after writing each batch whose label ends in "1", forcing a replay."""

    def __init__(self, *args, failures: list):
        super().__init__(*args)
        self.failures = failures

    def _start(self, name, stream, write, interval=None):
        def write_and_fail(batch_df, label):
            write(batch_df, label)
            if label.endswith("1") and label not in self.failures:
                self.failures.append(label)
                raise OSError("made-up outage")

        super()._start(name, stream, write_and_fail, interval)


def setup_ingest_query(job, topic_path, catalog_path, _):
    return ingest.ingest_meter_stream(job, topic_path, catalog_path, HOURLY).read


def history(job, topic_path, catalog_path, _):
    history_table = ingest.store_history(job, topic_path, catalog_path)
    return lambda: unpivot_meters(history_table.read())


def rejects(job, topic_path, catalog_path, _):
    rejects_table = ingest.quarantine_messages(job, topic_path, catalog_path)
    return lambda: rejects_table.read().selectExpr(
        "*", "length(payload) AS payload_bytes"
    )


def alerts(job, topic_path, catalog_path, dataset):
    limits_df = percentile_limits(dataset.readings())
    return monitors.detect_overloads(
        job, topic_path, catalog_path, limits_df, HOURLY
    ).read


def silences(job, topic_path, catalog_path, _):
    inactivity_log = monitors.detect_silent_buildings(job, topic_path, catalog_path)
    return lambda: monitors.silences(inactivity_log.read())


def make_query_setup(add_query, *query_args):
    return lambda job, topic_path, catalog_path, _: add_query(
        job, topic_path, catalog_path, *query_args
    ).read


def make_means_query_setup(add_query):
    return lambda job, topic_path, *_: add_query(job, topic_path).read


@pytest.mark.parametrize(
    ("first", "second"), [("rejects", "history"), ("averages", "means_topic")]
)
def test_failure_between_sink_writes_does_not_create_duplicates(
    spark, topic, tmp_path, monkeypatch, first, second
):
    job = StreamJob(spark, str(tmp_path / "job"), TO_THE_END)
    averages = ingest.ingest_meter_stream(job, *topic.source, HOURLY)
    topic.send({"00:00": 10, "00:15": "junk"})
    original_append = Table.append

    def failing_append(table, df, label=None):
        if table.path == job.path(second):
            raise OSError("made-up outage")
        return original_append(table, df, label)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(Table, "append", failing_append)
        job.run()
    assert (tmp_path / "job" / first).exists() and not (
        tmp_path / "job" / second
    ).exists()
    job.run()

    assert collect_sorted_rows(
        BuildingHistory(spark, job.path("history")).read(), "gen"
    ) == [(10.0,)]
    assert collect_sorted_rows(ingest.open_rejects_table(job).read(), "reason") == [
        ("bad_value",)
    ]
    expected = [(make_timestamp("23:30", -1), 1, 10), (make_timestamp("00:00"), 1, 10)]
    assert collect_sorted_rows(averages.read().drop("window_date")) == expected
    assert read_published_messages(spark, job.path("means_topic")).count() == 2


def test_interrupted_final_run_closes_windows_on_restart(spark, topic, tmp_path):
    # Disabling no-data micro-batches simulates a run that stops before closing its windows.
    interrupted_session = spark.newSession()
    interrupted_session.conf.set(
        "spark.sql.streaming.noDataMicroBatches.enabled", "false"
    )
    topic.send({"00:00": 1})
    for session, n_windows in ((interrupted_session, 0), (spark, 2), (spark, 2)):
        job = StreamJob(session, str(tmp_path / "job"), TO_THE_END)
        counts = monitors.window_counts(job, *topic.source, HOURLY)
        job.run()
        assert counts.read().count() == n_windows


def test_handles_out_of_order_files(spark, topic, tmp_path):
    for time_of_day in ("09:00", "05:00", "00:00"):
        topic.send({time_of_day: 1})
    job = StreamJob(
        spark, str(tmp_path / "job"), RunMode(batch_bytes=1, delay=0, final=True)
    )
    counts = monitors.window_counts(job, *topic.source, HOURLY)
    job.run()
    assert collect_sorted_rows(counts.read(), "n_messages") == [(1,)] * 6


def test_cluster_uses_rocksdb_state_store(spark, topic, tmp_path, monkeypatch):
    monkeypatch.setattr("wattloom.streaming.job.runs_on_one_machine", lambda _: False)
    original_conf = spark.conf.getAll
    for time_of_day, mode in (("00:00", RunMode()), ("00:10", TO_THE_END)):
        topic.send({time_of_day: 1})
        job = StreamJob(spark, str(tmp_path / "job"), mode)
        counts = monitors.window_counts(job, *topic.source, HOURLY)
        job.run()
    assert collect_sorted_rows(counts.read(), "n_messages") == [(2,), (2,)]
    assert (
        "RocksDB" in (tmp_path / "job/checkpoint/window_counts/offsets/0").read_text()
    )
    assert spark.conf.getAll == original_conf


def test_state_stays_bounded_while_processing_out_of_order_backlog(
    spark, topic, tmp_path
):
    for hours in (range(12, 24), range(12)):
        topic.send({f"{hour:02d}:10": 1 for hour in hours})
    job = StreamJob(spark, str(tmp_path / "job"), RunMode(batch_bytes=400, final=True))
    counts = monitors.window_counts(job, *topic.source, HOURLY)
    job.run()
    assert counts.read().count() == 48
    assert (
        max(p.stateOperators[0].numRowsTotal for p in job.progress("window_counts"))
        <= 24
    )


def test_new_input_after_final_run_is_rejected_before_any_write(spark, topic, tmp_path):
    job = StreamJob(spark, str(tmp_path / "job"), TO_THE_END)
    ingest.ingest_meter_stream(job, *topic.source, HOURLY)
    topic.send({"00:00": 1})
    job.run()
    topic.send({"05:00": 2})
    with pytest.raises(ValueError, match="final run"):
        job.run()
    assert collect_sorted_rows(
        BuildingHistory(spark, job.path("history")).read(), "gen"
    ) == [(1.0,)]


def test_adding_sink_to_existing_checkpoint_is_rejected(spark, topic, tmp_path):
    job = StreamJob(spark, str(tmp_path / "job"))
    ingest.quarantine_messages(job, *topic.source)
    job.run()
    ingest.store_history(job, *topic.source)
    with pytest.raises(ValueError, match="other outputs"):
        job.run()


def test_new_building_or_meter_propagates_to_history_and_averages(
    spark, topic, tmp_path
):
    additions_dir = tmp_path / "additions"
    write_table(additions_dir / "0.parquet", "layout_additions", [])
    job = StreamJob(spark, str(tmp_path / "job"))
    averages = ingest.ingest_meter_stream(
        job,
        *topic.source,
        Windows(3600, 3600),
        additions=str(additions_dir),
        write_rows=1,
    )
    topic.send({"00:00": 10, "00:01": 10})
    job.run()
    write_table(Path(topic.source[1]), "building_layouts", [layout(1), layout(3)])
    write_table(
        additions_dir / "1.parquet",
        "layout_additions",
        [(1, 1, make_timestamp("00:10"), "Sub_4")],
    )
    topic.send({"00:15": "40,5"})
    topic.send({"00:20": 7, "02:00": 0}, building_id=3)
    job.run()

    history_df = BuildingHistory(spark, job.path("history")).read()
    assert collect_sorted_rows(history_df.groupBy("building_id").count()) == [
        (1, 3),
        (3, 2),
    ]
    assert len(history_df.inputFiles()) == 5
    assert collect_sorted_rows(averages.read(), "building_id", "gen_avg") == [
        (1, 20),
        (3, 7),
    ]


def test_read_range_prunes_date_partitions_of_stream_outputs(spark, topic, tmp_path):
    job = StreamJob(spark, str(tmp_path / "job"), TO_THE_END)
    averages = ingest.ingest_meter_stream(job, *topic.source, Windows(3600, 3600))
    topic.send({"12:00": 5})
    next_day_messages = [(9, make_timestamp("12:00", 1), b"2024-04-02 12:00:00,1,6")]
    write_table(topic.folder / "next.parquet", "meter_messages", next_day_messages)
    job.run()
    # Corrupt the out-of-range partition so the queries fail unless it is pruned.
    out_of_range_files = list(tmp_path.glob("job/*/*/*_date=2024-04-02/**/*.parquet"))
    assert len(out_of_range_files) == 2
    for path in out_of_range_files:
        path.write_bytes(b"damaged")
    history = BuildingHistory(spark, job.path("history"))
    time_range = (make_timestamp("00:00"), make_timestamp("00:00", 1))
    assert collect_sorted_rows(read_range(history, *time_range), "gen") == [(5.0,)]
    assert collect_sorted_rows(
        read_range(averages, *time_range, "window_start"), "gen_avg"
    ) == [(5,)]


def test_idle_live_job_emits_results_on_processing_time(spark, topic, tmp_path):
    job = StreamJob(spark, str(tmp_path / "job"), RunMode(interval="2 seconds"))
    outputs = [
        monitors.window_counts(job, *topic.source, Windows(3600, 3600)),
        event_time.tumbling_panes(job, *topic.source),
        monitors.detect_silent_buildings(job, *topic.source),
    ]
    topic.send({"00:10": 4})
    with ThreadPoolExecutor(max_workers=1) as pool:
        job_future = pool.submit(job.run)
        deadline = time.monotonic() + 120
        while (
            any(output.is_new() for output in outputs) and time.monotonic() < deadline
        ):
            assert not job_future.done(), job_future.exception()
            time.sleep(0.2)
        job.stop()
    assert [collect_sorted_rows(output.read()) for output in outputs] == [
        [(make_timestamp("00:00"), 1, 1, 1)],
        [(make_timestamp("00:00"), 1, 1, "on_time", 1, 4.0)],
        [(1, make_timestamp("00:10"), None)],
    ]


def test_open_windows_accept_messages_from_later_runs(spark, topic, tmp_path):
    def run_counts_at(clock_time):
        job = StreamJob(
            spark,
            str(tmp_path / "job"),
            RunMode(delay=0, clock=make_timestamp(clock_time)),
        )
        return run_and_get_new_rows(
            job, monitors.window_counts(job, *topic.source, HOURLY)
        )

    topic.send({"00:10": 1})
    assert run_counts_at("00:30") == [(make_timestamp("23:30", -1), 1, 1, 1)]
    topic.send({"00:40": 1})
    assert run_counts_at("00:59:59") == []
    assert run_counts_at("01:00") == [(make_timestamp("00:00"), 1, 2, 2)]
