"""End-to-end tests that run the CLI commands in typical workflow order."""

import pytest

from tests.builders import DAY, make_timestamp, export_header, collect_sorted_rows
from wattloom import cli
from wattloom.sources import schemas
from wattloom.sources.tables import read_rows
from wattloom.sources.topics import read_published_messages


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands `@name` to a path under `tmp_path`."""
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda path, schema: collect_sorted_rows(
        read_rows(spark, str(tmp_path / path), schema)
    )


@pytest.fixture(autouse=True)
def export_file(tmp_path):
    lines = [
        export_header((7, 10, 9)),
        f"{DAY}T00:15:00Z;21.9;3;4",
        f"{DAY}T00:00:00Z;10.9;1;2",
    ]
    (tmp_path / "export.csv").write_text("\n".join(lines))


def test_export_to_live_averages_end_to_end(run, stored, capsys):
    run("prepare-archives @export.csv @archives")
    run("update-catalog @export.csv @catalog")
    run(f"replay @archives @topic @refused --start {DAY}T12:00 --step 60")
    run("ingest @topic @catalog @job --history @history --final")
    run("follow-means @job/means_topic @display")
    run("follow window_counts,meter_averages @topic @catalog @extras --final")
    run("show-building @history @catalog 7")
    run(
        "sql @history @job/averages @catalog TABLE`m_building7` --buildings 7,8 --prefix m_"
    )

    expected = [(make_timestamp("11:57:30"), 7, 16), (make_timestamp("12:00"), 7, 16)]
    assert stored("job/averages", schemas.AVERAGES) == expected
    assert stored("display/averages", schemas.AVERAGES) == expected
    assert stored("display/current_averages", "gen_mean double") == [(15.5,)]
    assert stored("extras/window_counts", "n_messages bigint") == [(2,), (2,)]
    assert stored("extras/meter_averages", "wh_avg bigint") == [(2,), (3,), (16,)]
    assert stored("display/total_load", "total_wh double") == [(15.5,), (15.5,)]
    stdout = capsys.readouterr().out
    assert "reading_ts|building_id| Gen|Sub_10|Sub_9" in stdout
    assert "timestamp|building_id| Gen|Sub_10|Sub_9" in stdout


def test_history_maintenance(spark, run, stored, tmp_path):
    run("update-catalog @export.csv @catalog")
    run("load-exports @export.csv @loaded @refused")
    run("store @loaded @history")
    run("republish @history @catalog @topic @aside")
    run("merge-messages @topic @catalog @history @rejects")
    run("backfill-history @export.csv @history")
    run("reprocess @rejects @catalog @export.csv @history")
    run("compact @history")
    run("daily-energy @history @daily")
    run(f"daily-energy @history @daily --since {DAY}")
    run("backfill-averages @history @averages --window 3600")
    run("backfill-averages @history @hopping --window 3600 --period 900")

    assert read_published_messages(spark, str(tmp_path / "topic")).count() == 2
    assert stored("history", "gen double") == [(10.9,), (21.9,)]
    assert stored("daily", "energy_wh double, refreshed boolean") == [(32.8, True)]
    assert stored("averages", "gen_avg bigint") == [(16,), (16,)]
    assert stored("hopping", "gen_avg bigint") == [(10,), (16,), (16,), (16,), (21,)]


def test_query_accepts_parameters_as_cli_options(run, stored, small_data):
    run(f"query top_consumers {small_data} --places 1 --save-to @top")
    assert set(stored("top", "place int")) == {(1,)}


def test_replay_reorders_columns_to_match_catalog(spark, run, tmp_path):
    reordered = [export_header((7, 9, 10), (8,)), f"{DAY}T00:00:00Z;1;9;10;5"]
    (tmp_path / "reordered.csv").write_text("\n".join(reordered))
    run("update-catalog @export.csv @catalog")
    run("prepare-archives @reordered.csv @archives")
    run(f"replay @archives @topic @refused --start {DAY} --catalog @catalog")
    assert collect_sorted_rows(
        read_published_messages(spark, str(tmp_path / "topic")), "payload"
    ) == [
        (f"{DAY} 00:00:00,7,1.0,10.0,9.0".encode(),),
        (f"{DAY} 00:00:00,8,5".encode(),),
    ]


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("follow alerts @topic @catalog @job", "option is missing: alerts"),
        ("follow-means @topic @job --rounding up", "rounding must be"),
        ("compact @typo", "typo does not exist"),
        ("prepare-archives @typo @archives", "typo does not exist"),
    ],
)
def test_invalid_arguments_fail_before_writing_output(run, tmp_path, line, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run(line)
    assert [path.name for path in tmp_path.iterdir()] == ["export.csv"]
