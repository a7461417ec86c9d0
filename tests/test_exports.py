import gzip
import json
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    export_header,
    make_file_lines_df,
    make_df,
    layout,
    collect_sorted_rows,
)
from wattloom.jobs import exports as jobs
from wattloom.jobs.replay import replay_archives
from wattloom.operators import wide
from wattloom.operators.catalog import catalog_to_layouts
from wattloom.plans.exports import split_archive_by_building
from wattloom.sources import schemas
from wattloom.sources.catalog_files import read_catalog, read_layouts, write_catalog
from wattloom.sources.history import BuildingHistory
from wattloom.sources.line_files import read_archive, read_export, read_text_lines
from wattloom.sources.tables import Table
from wattloom.sources.topics import read_published_messages

HEADER = export_header((12, 14), (3,))
# DST ends between these two lines, so the later one sorts first lexicographically.
EARLIER = "2024-11-03T01:45:00-04:00;1.0;;3"
LATER = "2024-11-03T01:00:00-05:00;4.0;5.0;6.0"


@pytest.fixture
def exports(spark):
    return make_file_lines_df(
        spark, {1: [HEADER, LATER + "\r", "oops", EARLIER], 2: ["1_Temperature", LATER]}
    )


@pytest.fixture
def quarantine(spark, tmp_path):
    return Table(spark, str(tmp_path / "quarantine"), schemas.REJECTED_LINES)


def read_payloads(spark, topic):
    return [
        payload.decode()
        for (payload,) in collect_sorted_rows(
            read_published_messages(spark, topic), "payload"
        )
    ]


def test_archive_is_gzip_text_in_chronological_order(exports, tmp_path):
    archives = jobs.prepare_archives(exports, str(tmp_path))
    part_files = sorted(Path(archives.path("archives")).glob("export_id=1/part-*.gz"))
    assert gzip.decompress(b"".join(map(Path.read_bytes, part_files))).decode().split(
        "\n"
    ) == [
        "timestamp,Gen,Sub_14,Gen",
        EARLIER.replace(";", ","),
        LATER.replace(";", ","),
        "",
    ]
    assert collect_sorted_rows(archives.layouts(), "building_id", "meters") == [
        (3, ["Gen"]),
        (12, ["Gen", "Sub_14"]),
    ]
    assert collect_sorted_rows(archives.quarantine()) == [
        (1, 3, "oops", "bad_width"),
        (2, 1, "1_Temperature", "bad_header"),
        (2, 2, LATER, "bad_header"),
    ]


def test_prepare_archives_overwrites_previous_output(spark, exports, tmp_path):
    jobs.prepare_archives(exports, str(tmp_path))
    archives = jobs.prepare_archives(
        make_file_lines_df(spark, {5: [HEADER]}), str(tmp_path), "none"
    )
    assert collect_sorted_rows(archives.lines()) == [(5, 1, "timestamp,Gen,Sub_14,Gen")]
    assert archives.quarantine().isEmpty()


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [f"line {n}" * (n % 7) for n in range(3_000)]
    (tmp_path / "41.csv").write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    expected = [(41, line_no, line) for line_no, line in enumerate(lines, 1)]
    assert collect_sorted_rows(read_text_lines(session, str(tmp_path))) == expected


def test_each_export_file_is_read_with_its_own_header(spark, tmp_path):
    (tmp_path / "north 1.csv").write_text(f"\ufeff{HEADER}\r\n{LATER}\r\n")
    (tmp_path / "south 1.csv").write_text(f"{export_header((7, 1, 2))}\n{LATER}\n")
    readings_df = wide.parse_export_readings(read_export(spark, str(tmp_path)))
    assert collect_sorted_rows(readings_df, "building_id", "gen", "subs.wh") == [
        (3, 6.0, []),
        (7, 4.0, [5.0, 6.0]),
        (12, 4.0, [5.0]),
    ]


def test_reloading_a_file_creates_no_duplicates(spark, exports, quarantine, tmp_path):
    history = BuildingHistory(spark, str(tmp_path / "history"))
    jobs.load_exports(exports, history, quarantine)
    jobs.load_exports(
        exports.union(make_file_lines_df(spark, {3: [HEADER, LATER]})),
        history,
        quarantine,
    )
    assert collect_sorted_rows(history.read_building(12), "export_id", "line_no") == [
        (1, 2),
        (1, 4),
        (3, 2),
    ]
    assert quarantine.read().count() == 3


def test_bad_and_missing_headers_are_quarantined(exports, quarantine):
    jobs.derive_layouts(exports.where("NOT (file_id = 1 AND line_no = 1)"), quarantine)
    assert collect_sorted_rows(quarantine.read(), "file_id", "reason") == [
        (1, "missing_header"),
        (2, "bad_header"),
    ]


def test_replay_splits_at_each_main_meter_and_is_idempotent(
    spark, quarantine, tmp_path
):
    header = "timestamp,Gen,Sub_1,Sub_3,Gen,Sub_1,Gen"
    lines = [header, "2024-03-31T20:00:00-04:00,6443.0,1941.0,40.0,5397.0,2590.0,0.0"]
    lines += ["2024-04-01 00:15:00,1,2,,4,5,6", "too,short", header]
    archive_path = tmp_path / "meters.csv.gz"
    topic = str(tmp_path / "topic")
    archive_path.write_bytes(gzip.compress("\r\n".join(lines).encode()))

    normalized_df = wide.normalize_archive(read_archive(spark, str(archive_path)))
    for _ in range(2):
        replay_archives(normalized_df, topic, quarantine, "2025-01-01", step=60)
    assert read_payloads(spark, topic) == [
        "2025-01-01 00:00:00,1,6443.0,1941.0,40.0",
        "2025-01-01 00:00:00,2,5397.0,2590.0",
        "2025-01-01 00:00:00,3,0.0",
        "2025-01-01 00:01:00,1,1,2,",
        "2025-01-01 00:01:00,2,4,5",
        "2025-01-01 00:01:00,3,6",
    ]
    assert collect_sorted_rows(quarantine.read(), "line_no", "reason") == [
        (4, "bad_width")
    ]


def test_replaying_prepared_archives_preserves_building_ids(
    spark, exports, quarantine, tmp_path
):
    archives = jobs.prepare_archives(exports, str(tmp_path / "archives"))
    replay_archives(
        archives.checked_lines(), str(tmp_path / "topic"), quarantine, "2025-01-01", 900
    )
    assert [p.split(",")[1] for p in read_payloads(spark, str(tmp_path / "topic"))] == [
        "12",
        "3",
        "12",
        "3",
    ]


def test_merge_catalog_is_idempotent(spark, exports, tmp_path):
    layouts_df = catalog_to_layouts(
        make_df(spark, "building_layouts", [layout(12, "Sub_20")])
    )
    expected = [(3, ["Gen"]), (12, ["Gen", "Sub_20", "Sub_14"])]
    for _ in range(2):
        jobs.merge_catalog(layouts_df, exports, str(tmp_path))
        layouts_df = read_layouts(spark, str(tmp_path))
        assert collect_sorted_rows(layouts_df) == expected


def test_catalog_is_saved_as_json_objects(spark, tmp_path):
    catalog_df = make_df(
        spark, "building_layouts", [layout(2**60 + 1, "Sub_10", "Sub_9")]
    )
    write_catalog(catalog_df, str(tmp_path))
    saved_entry = json.loads(
        "".join(path.read_text() for path in tmp_path.glob("version=1/*.json"))
    )
    assert saved_entry["building_id"] == 2**60 + 1
    assert saved_entry["fields"][3] == {
        "name": "Sub_10",
        "type": "FLOAT",
        "mode": "NULLABLE",
    }
    assert collect_sorted_rows(
        read_catalog(spark, str(tmp_path))
    ) == collect_sorted_rows(catalog_df)


def test_json_array_without_ids_gets_one_based_building_ids(spark, tmp_path):
    entries = [
        {"fields": [dict(zip(("name", "type", "mode"), field)) for field in fields]}
        for _, fields in (layout(None, "Sub_14"), layout(None))
    ]
    path = tmp_path / "schemas.txt"
    path.write_text(" " + json.dumps(entries, indent=2))
    assert collect_sorted_rows(read_layouts(spark, str(path))) == [
        (1, ["Gen", "Sub_14"]),
        (2, ["Gen"]),
    ]


def test_malformed_catalog_raises_error(spark, tmp_path):
    # The JSON is deliberately truncated.
    (tmp_path / "catalog.json").write_text('{"building_id": 1, "fields": [')
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_catalog(spark, str(tmp_path)).collect()


def test_archives_can_be_read_from_text_files_in_data_dir(spark, tmp_path):
    (tmp_path / "archives").mkdir()
    text = "timestamp,Gen,Gen,Sub_1\n2024-04-01 00:00:00,1.5,,3\n"
    (tmp_path / "archives" / "5.csv.gz").write_bytes(gzip.compress(text.encode()))
    values_df = split_archive_by_building(spark, str(tmp_path))
    assert collect_sorted_rows(
        values_df, "archive_id", "building_id", "meter", "wh"
    ) == [
        (5, 1, "Gen", 1.5),
        (5, 2, "Gen", None),
        (5, 2, "Sub_1", 3.0),
    ]


def test_partitioned_gzip_archives_match_parquet_table(spark, medium_data, tmp_path):
    archive_pdf = pq.read_table(f"{medium_data}/archive_lines.parquet").to_pandas()
    for (first_id, archive_id), lines_pdf in archive_pdf.groupby(
        ["first_building_id", "archive_id"]
    ):
        path = (
            tmp_path
            / "archives"
            / f"first_building_id={first_id}"
            / f"{archive_id}.csv.gz"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        text = "\n".join(lines_pdf.sort_values("line_no").line_text.str.rstrip("\n"))
        path.write_bytes(gzip.compress(text.encode()))
    gzip_rows = collect_sorted_rows(split_archive_by_building(spark, str(tmp_path)))
    assert gzip_rows == collect_sorted_rows(
        split_archive_by_building(spark, medium_data)
    )


@pytest.mark.parametrize("name", ["export.csv", "7.csv"])
def test_new_export_with_reused_filename_is_loaded(spark, quarantine, tmp_path, name):
    history = BuildingHistory(spark, str(tmp_path / "history"))
    path = tmp_path / name
    for line, mtime in ((EARLIER, 1_000), (LATER, 2_000), (LATER, 2_000)):
        path.write_text(f"{HEADER}\n{line}\nbad {mtime}")
        os.utime(path, (mtime, mtime))
        jobs.load_exports(read_export(spark, str(path)), history, quarantine)
    assert collect_sorted_rows(history.read_building(3), "gen") == [(3.0,), (6.0,)]
    assert collect_sorted_rows(quarantine.read(), "line_text") == [
        ("bad 1000",),
        ("bad 2000",),
    ]


def test_failed_load_does_not_mark_files_as_loaded(
    spark, exports, quarantine, tmp_path, monkeypatch
):
    history = BuildingHistory(spark, str(tmp_path / "history"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(history, "append", lambda *_: 1 / 0)
        jobs.load_exports(exports, history, quarantine)
    jobs.load_exports(exports, history, quarantine)
    assert (history.read().count(), quarantine.read().count()) == (4, 3)


def test_unnumbered_files_get_ids_in_mtime_order(spark, tmp_path):
    for name, mtime in (("a", 3_000), ("b", 1_000), ("c", 2_000), ("d", 2_000)):
        (tmp_path / f"{name}.csv").write_text(name)
        os.utime(tmp_path / f"{name}.csv", (mtime, mtime))
    lines = collect_sorted_rows(read_text_lines(spark, str(tmp_path)))
    assert [line[1:] for line in lines] == [(1, name) for name in "bcda"]
