from datetime import date

import pytest

from tests.builders import (
    DAY,
    make_timestamp,
    export_header,
    make_file_lines_df,
    make_df,
    layout,
    reading,
    collect_sorted_rows,
)
from wattloom.jobs import maintenance, storage
from wattloom.jobs.replay import republish_history
from wattloom.operators.catalog import catalog_to_layouts
from wattloom.operators.messages import parse_readings
from wattloom.sources import schemas
from wattloom.sources.history import open_history_by_date, read_range
from wattloom.sources.line_files import read_text_lines
from wattloom.sources.tables import Table
from wattloom.sources.topics import read_published_messages


@pytest.fixture
def history(spark, tmp_path):
    table = open_history_by_date(spark, str(tmp_path / "history"))
    initial_rows = [
        reading(1, make_timestamp("00:00"), 1.0, make_timestamp("00:01"), Sub_1=0.5),
        reading(1, make_timestamp("00:00", -1), 7.0),
    ]
    table.append(make_df(spark, "meter_readings", initial_rows))
    return table


@pytest.fixture
def rejects(spark, tmp_path):
    return Table(spark, str(tmp_path / "rejects"), schemas.REJECTED_MESSAGES)


@pytest.fixture
def layouts(spark):
    return catalog_to_layouts(make_df(spark, "building_layouts", [layout(1, "Sub_1")]))


def sent(spark, *id_payload_pairs):
    return make_df(
        spark,
        "meter_messages",
        [
            (message_id, make_timestamp("00:05"), payload.encode())
            for message_id, payload in id_payload_pairs
        ],
    )


def test_merge_upserts_whole_rows_and_is_idempotent(spark, history, layouts, rejects):
    messages_df = sent(
        spark, (1, f"{DAY} 00:00:00,1,,2.5"), (2, f"{DAY} 00:15:00,1,3"), (3, "junk")
    )
    for _ in range(2):
        maintenance.merge_messages(history, messages_df, layouts, rejects)
        assert collect_sorted_rows(history.read(), "reading_ts", "gen", "subs.wh") == [
            (make_timestamp("00:00", -1), 7.0, []),
            (make_timestamp("00:00"), None, [2.5]),
            (make_timestamp("00:15"), 3.0, [None]),
        ]
        assert collect_sorted_rows(rejects.read(), "payload", "reason") == [
            (b"junk", "bad_timestamp")
        ]


def test_backfill_inserts_only_missing_readings(spark, history):
    lines = [
        export_header((1, 4)),
        f"{DAY} 00:00:00;9;9",
        f"{DAY} 00:15:00;2;1",
        f"{DAY} 00:30:00;;",
    ]
    for _ in range(2):
        maintenance.backfill_from_exports(
            history, make_file_lines_df(spark, {8: lines})
        )
        assert collect_sorted_rows(
            history.read(), "gen", "export_id", "subs.meter"
        ) == [
            (1.0, None, ["Sub_1"]),
            (2.0, 8, ["Sub_4"]),
            (7.0, None, []),
        ]


def test_compaction_keeps_latest_arrival_and_is_idempotent(spark, history):
    duplicates = [
        reading(1, make_timestamp("00:00"), 2.0, make_timestamp("00:02"), Sub_1=9.0),
        reading(1, make_timestamp("00:00"), 99.0),
    ]
    history.append(make_df(spark, "meter_readings", duplicates * 2))
    for _ in range(2):
        maintenance.compact_history(history)
        assert collect_sorted_rows(history.read(), "gen", "subs.wh") == [
            (2.0, [9.0]),
            (7.0, []),
        ]


def test_reprocessing_recovers_from_failure_between_writes(
    spark, history, layouts, rejects, monkeypatch
):
    recoverable = (1, f"{DAY} 00:00:00,5,1.0,2.0")
    messages_df = sent(
        spark, recoverable, recoverable, (2, f"{DAY} 00:00:00,6,1.0"), (3, "junk")
    )
    maintenance.quarantine_new_rejects(rejects, parse_readings(messages_df, layouts))
    exports_df = make_file_lines_df(
        spark, {1: [export_header((5,))], 2: [export_header((5, 3))]}
    )

    def reprocess():
        return maintenance.reprocess_unknown_buildings(
            rejects, history, layouts, exports_df
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(rejects, "rewrite", lambda _: 1 / 0)
        reprocess()
    assert [reprocess(), reprocess()] == [1, 0]
    assert collect_sorted_rows(
        history.read().filter("building_id = 5"), "export_id", "subs.wh"
    ) == [(2, [2.0])]
    assert collect_sorted_rows(rejects.read(), "message_id") == [(2,), (3,)]


def test_incremental_refresh_rewrites_only_affected_partitions(
    spark, history, tmp_path
):
    history.append(
        make_df(spark, "meter_readings", [reading(2, make_timestamp("00:00"), 50.0)])
    )
    daily_table = maintenance.daily_energy_table(spark, str(tmp_path / "daily"))
    maintenance.build_daily_energy(daily_table, history.read())
    late_readings = [
        reading(1, make_timestamp("00:00"), 10.0, make_timestamp("09:00")),
        reading(1, make_timestamp("00:20"), 5.0, make_timestamp("09:00")),
    ]
    for _ in range(2):
        maintenance.refresh_daily_energy(
            daily_table, history.read(), make_df(spark, "meter_readings", late_readings)
        )
        assert collect_sorted_rows(
            daily_table.read(), "reading_date", "building_id", "energy_wh", "refreshed"
        ) == [
            (date(2024, 3, 31), 1, 7.0, False),
            (date(2024, 4, 1), 1, 15.0, True),
            (date(2024, 4, 1), 2, 50.0, False),
        ]
    assert all(
        partition_dir.endswith(DAY) for partition_dir in daily_table.replaced_folders()
    )


def test_republish_quarantines_buildings_without_a_layout(spark, layouts, tmp_path):
    readings_df = make_df(
        spark,
        "meter_readings",
        [reading(b, make_timestamp("00:00"), 870.0) for b in (1, 2)],
    )
    topic = str(tmp_path / "topic")
    quarantine = Table(spark, str(tmp_path / "aside"), schemas.READINGS)
    for _ in range(2):
        republish_history(readings_df, layouts, topic, quarantine, label="april")
    assert collect_sorted_rows(read_published_messages(spark, topic), "payload") == [
        (f"{DAY} 00:00:00,1,870.0,".encode(),)
    ]
    assert collect_sorted_rows(quarantine.read(), "building_id") == [(2,)]


def test_cells_are_read_by_building_and_time_range(spark, history, tmp_path):
    samples_df = make_df(
        spark,
        "climate_samples",
        [(b, make_timestamp("00:10"), "radon", 3.0) for b in (1, 2)],
    )
    cells_table = storage.write_sparse(
        history.read(), samples_df, str(tmp_path / "cells")
    )
    filtered_df = read_range(
        cells_table, make_timestamp("00:00"), make_timestamp("01:00"), "cell_ts"
    ).filter("building_id = 1")
    assert collect_sorted_rows(filtered_df, "cell_name", "cell_value") == [
        ("Gen", 1.0),
        ("Sub_1", 0.5),
        ("radon", 3.0),
    ]


def test_each_building_gets_a_table_with_its_own_columns(spark, history, tmp_path):
    layouts_df = catalog_to_layouts(
        make_df(spark, "building_layouts", [layout(1, "Sub_2", "Sub_1"), layout(2)])
    )
    output_dir = storage.write_building_tables(
        history.read(), layouts_df, str(tmp_path / "tables")
    )
    assert collect_sorted_rows(read_text_lines(spark, output_dir)) == [
        (1, 1, "timestamp,building_id,Gen,Sub_2,Sub_1"),
        (1, 2, "2024-03-31 00:00:00,1,7.0,,"),
        (1, 3, "2024-04-01 00:00:00,1,1.0,,0.5"),
        (2, 1, "timestamp,building_id,Gen"),
    ]
