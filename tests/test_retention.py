from datetime import date

import pytest

from tests.builders import make_timestamp, make_df, reading, collect_sorted_rows
from wattloom.jobs.retention import TieredHistory
from wattloom.sources.history import BuildingHistory, open_history_by_date

CUTOFF = date(2024, 4, 2)


def readings(spark, *day_and_gen):
    rows = [reading(1, make_timestamp("12:00", day), gen) for day, gen in day_and_gen]
    return make_df(spark, "meter_readings", rows)


def totals(tiered_history):
    return collect_sorted_rows(
        tiered_history.daily_totals(), "tier", "n_stored", "n_values", "wh_sum"
    )


@pytest.fixture(params=["by date", "by date and building"])
def tiered(request, spark, tmp_path):
    path = str(tmp_path / "history")
    by_date_only = request.param == "by date"
    history = (
        open_history_by_date(spark, path)
        if by_date_only
        else BuildingHistory(spark, path, dated=True)
    )
    history.append(readings(spark, (0, 1.0), (0, 2.0), (1, 10.0)))
    return TieredHistory(history, str(tmp_path / "summaries"))


def test_interrupted_rollup_does_not_double_count_and_rerun_is_noop(
    tiered, tmp_path, monkeypatch
):
    retained_files = {
        path for path in tiered.history.read().inputFiles() if "2024-04-02" in path
    }
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(tiered.history, "_revise", lambda *_: 1 / 0)
        tiered.retire_before(CUTOFF)
    assert totals(tiered) == [("raw", 1, 1, 10.0), ("raw", 2, 2, 3.0)]

    tiered.retire_before(CUTOFF)
    paths_before_rerun = set(tmp_path.rglob("*"))
    tiered.retire_before(CUTOFF)
    assert set(tmp_path.rglob("*")) == paths_before_rerun
    assert totals(tiered) == [("hourly", 1, 2, 3.0), ("raw", 1, 1, 10.0)]
    assert set(tiered.history.read().inputFiles()) == retained_files


def test_late_reading_is_merged_into_existing_rollup(spark, tiered):
    tiered.retire_before(CUTOFF)
    tiered.history.append(readings(spark, (0, 4.0)))
    tiered.retire_before(CUTOFF)
    assert totals(tiered) == [("hourly", 1, 3, 7.0), ("raw", 1, 1, 10.0)]
