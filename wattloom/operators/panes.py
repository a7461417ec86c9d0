"""Tumbling event-time windows with early, on-time and late triggers and accumulating panes.

Triggers are driven by arrival time. A message is early if it arrives before its window ends, late
if it arrives within the allowed lateness after that, and dropped otherwise.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)

from wattloom.functions.times import SECONDS_PER_HOUR, MICROS_PER_SECOND, floor_time
from wattloom.operators.averages import valid_main_meter_readings
from wattloom.operators.skew import with_running_aggregates, tiebreaker
from wattloom.sources.workspace import materialize

PANES_SCHEMA = (
    "window_start timestamp, building_id bigint, pane_no bigint, timing string, "
    "n_values bigint, gen_mean double"
)
OPEN_WINDOWS_SCHEMA = (
    "window_start timestamp, building_id bigint, n_early bigint, early_wh double, "
    "n_late bigint, late_wh double, ended boolean"
)

_WINDOW_KEY = ["window_start", "building_id"]
_TOTAL_COLUMNS = ["n_early", "early_wh", "n_late", "late_wh"]


@dataclass(frozen=True)
class PaneTrigger:
    """Trigger settings that control when a window of `size` seconds emits a pane.

    `early`    after every `early_every` early messages
    `on_time`  when the window ends, if it has any early message
    `late`     after every `late_every` late messages
    `final`    `lateness` seconds after the window ends, if any late message is not yet in a pane
    """

    size: int = SECONDS_PER_HOUR
    early_every: int = 2
    late_every: int = 4
    lateness: int = SECONDS_PER_HOUR // 2

    def __post_init__(self):
        if min(self.size, self.early_every, self.late_every) < 1 or self.lateness < 0:
            raise ValueError(
                f"size and counts must be positive, and lateness at least 0: {self}"
            )

    def has_ended(self, clock: Column) -> Column:
        """Return whether the window has ended at `clock`, in microseconds since the epoch."""
        return clock >= unix_micros("window_start") + self.size * MICROS_PER_SECOND

    def has_expired(self, clock: Column) -> Column:
        """Return whether the window's allowed lateness has elapsed at `clock`."""
        return self.has_ended(clock - self.lateness * MICROS_PER_SECOND)


def tumbling_panes(
    readings: DataFrame, trigger: PaneTrigger = PaneTrigger()
) -> DataFrame:
    """Replay stored readings in arrival order and return all panes they would have fired."""
    deltas = _contributions(readings.filter("arrival_ts IS NOT NULL"), trigger, None)
    deltas = materialize(deltas, "pane-steps")
    return _count_triggered_panes(deltas, trigger).unionByName(
        closing_panes(_aggregate_totals(deltas), trigger)
    )


def advance_panes(
    readings: DataFrame,
    open_windows: DataFrame,
    trigger: PaneTrigger,
    previous_clock: int | None,
    current_clock: int,
) -> tuple[DataFrame, DataFrame]:
    """Advance from `previous_clock` to `current_clock` and return fired panes and open windows."""
    deltas = _contributions(readings, trigger, previous_clock).unionByName(
        open_windows, allowMissingColumns=True
    )
    totals = _aggregate_totals(deltas)
    clock = lit(current_clock).cast("long")
    fired_panes = _count_triggered_panes(deltas, trigger).unionByName(
        closing_panes(totals, trigger, clock)
    )
    return fired_panes, totals.filter(~trigger.has_expired(clock)).withColumn(
        "ended", trigger.has_ended(clock)
    )


def closing_panes(
    totals: DataFrame, trigger: PaneTrigger, clock: Column | None = None
) -> DataFrame:
    """Return the on-time and final panes due at `clock`, or at end of input if it is None."""
    on_time_due = expr("NOT ended AND n_early > 0")
    final_due = col("n_late") % trigger.late_every != 0
    if clock is not None:
        on_time_due &= trigger.has_ended(clock)
        final_due &= trigger.has_expired(clock)
    due_panes = array(
        when(on_time_due, _build_pane("on_time", trigger)),
        when(final_due, _build_pane("final", trigger)),
    )
    panes = totals.select(*_WINDOW_KEY, explode(due_panes).alias("pane"))
    return panes.filter("pane IS NOT NULL").select(*_WINDOW_KEY, "pane.*")


def _contributions(
    readings: DataFrame, trigger: PaneTrigger, clock: int | None
) -> DataFrame:
    """Compute each message's contribution to its window's totals."""
    # Clamp arrival time so that an out-of-order message cannot move the clock backwards.
    effective_arrival = greatest(unix_micros("arrival_ts"), lit(clock))
    windowed = valid_main_meter_readings(readings).withColumn(
        "window_start", floor_time("reading_ts", trigger.size)
    )
    unexpired = windowed.filter(~trigger.has_expired(effective_arrival)).withColumns(
        {
            "n_late": trigger.has_ended(effective_arrival).cast("long"),
            "turn": col(
                "message_id" if "message_id" in readings.columns else "reading_ts"
            ),
            "copy": tiebreaker(readings, "reading_ts"),
        }
    )
    return unexpired.selectExpr(
        *_WINDOW_KEY,
        "arrival_ts",
        "turn",
        "gen",
        "copy",
        "1 - n_late AS n_early",
        "double(gen * (1 - n_late)) AS early_wh",
        "n_late",
        "double(gen * n_late) AS late_wh",
        "false AS ended",
    )


def _aggregate_totals(deltas: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    return deltas.groupBy(*_WINDOW_KEY).agg(*sums, F.max("ended").alias("ended"))


def _count_triggered_panes(deltas: DataFrame, trigger: PaneTrigger) -> DataFrame:
    """Return the early and late panes. Prior window state has no arrival time, so it sorts first."""
    sums = {f"running_{name}": col(name) for name in _TOTAL_COLUMNS}
    running_totals = (
        with_running_aggregates(
            deltas, _WINDOW_KEY, ["arrival_ts", "turn", "gen", "copy"], sums
        )
        .filter("arrival_ts IS NOT NULL")
        .selectExpr(
            *_WINDOW_KEY, *(f"running_{name} AS {name}" for name in _TOTAL_COLUMNS)
        )
    )
    n_early = col("n_early")
    n_late = col("n_late")
    pane = when(
        (n_late == 0) & (n_early % trigger.early_every == 0),
        _build_pane("early", trigger),
    )
    pane = pane.when(
        (n_late > 0) & (n_late % trigger.late_every == 0), _build_pane("late", trigger)
    )
    return (
        running_totals.withColumn("pane", pane)
        .filter("pane IS NOT NULL")
        .select(*_WINDOW_KEY, "pane.*")
    )


def _build_pane(timing: str, trigger: PaneTrigger) -> Column:
    """Build a pane struct from a window's totals. `pane_no` is derived from the counts alone."""
    early_pane_no = f"n_early div {trigger.early_every:d}"
    late_pane_no = (
        f"{early_pane_no} + least(n_early, 1) + n_late div {trigger.late_every:d}"
    )
    pane_no, count, total = {
        "early": (early_pane_no, "n_early", "early_wh"),
        "on_time": (f"{early_pane_no} + 1", "n_early", "early_wh"),
        "late": (late_pane_no, "n_early + n_late", "early_wh + late_wh"),
        "final": (f"{late_pane_no} + 1", "n_early + n_late", "early_wh + late_wh"),
    }[timing]
    return struct(
        expr(pane_no).alias("pane_no"),
        lit(timing).alias("timing"),
        expr(count).alias("n_values"),
        try_divide(expr(total), expr(count)).alias("gen_mean"),
    )
