"""Report tests on small inputs with hand-computed results, covering ties and boundary cases."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from math import inf, nan

import pytest

from tests.builders import (
    DAY,
    make_timestamp,
    export_header,
    layout,
    reading,
    collect_sorted_rows,
    write_table,
)
from wattloom.functions.times import as_utc
from wattloom.plans.registry import QUERIES
from wattloom.sources.dataset import TABLES

SUNDAY = date(2024, 3, 31)
MONDAY = date(2024, 4, 1)
TUESDAY = date(2024, 4, 2)
SECOND = timedelta(seconds=1)
MICROSECOND = timedelta(microseconds=1)
CASES = {}


def case(
    query: str,
    expected: list[tuple],
    where: str = "true",
    options: tuple = (),
    **tables,
):
    CASES[query] = expected, where, options, tables


def slot(index: int):
    return make_timestamp("00:00") + 900 * index * SECOND


def loads(gen_by_slot: dict, building_id: int = 1) -> list[tuple]:
    return [
        reading(building_id, slot(index), gen) for index, gen in gen_by_slot.items()
    ]


def messages(*arrival_and_text: tuple) -> list[tuple]:
    rows = enumerate(arrival_and_text, 1)
    return [
        (n, make_timestamp(arrival), f"{DAY} {text}".encode())
        for n, (arrival, text) in rows
    ]


def export(*lines: str, export_id: int = 1) -> list[tuple]:
    return [(export_id, n, line) for n, line in enumerate(lines, 1)]


case(
    "daily_completeness",
    [(1, MONDAY, 4, 2, 2 / 96), (2, date(2024, 10, 21), 0, 0, 0.0)],
    where="reading_date <= '2024-10-21'",
    meter_readings=[
        *loads({0: 1.0, 1: nan, 2: 0.0}),
        reading(1, make_timestamp("00:14:59"), 2.0),
    ],
    building_layouts=[layout(2)],
)
case(
    "reading_gaps",
    [(1, slot(-1), slot(2), 3)],
    meter_readings=loads({-3: 1.0, -2: 1.0, 0: inf, 2: 1.0, 5: None}),
)
case(
    "fill_short_gaps",
    [
        *((1, slot(n), float(n), 0 < n < 9) for n in range(10)),
        (1, slot(19), 5.0, False),
    ],
    meter_readings=loads({0: 0.0, 9: 9.0, 19: 5.0}),
)
case(
    "stuck_meter_runs",
    [(1, slot(-4), slot(4), 8, -1.5)],
    meter_readings=loads(
        dict.fromkeys([*range(-4, 4), *range(5, 12)], -1.5) | {12: -1.4}
    ),
)
case(
    "submeter_balance",
    [(1, MONDAY, 3, 2, 1, slot(1))],
    meter_readings=[
        reading(1, slot(0), 10.0, Sub_1=5.9, Sub_2=5.9),
        reading(1, slot(2), 10.9, Sub_1=11.0),
        reading(1, slot(1), 0.0, Sub_1=1.0, Sub_2=nan),
        reading(1, slot(3), 1.0, Sub_1=1e15),
    ],
)
case(
    "reconcile_topic_with_history",
    [(1, MONDAY, 1, 1, 2, 1)],
    meter_readings=loads({0: 10.0, 1: nan, 2: 1.5, 3: 1.0}),
    meter_messages=messages(
        *(
            ("01:00", text)
            for text in ("00:00:00,01,1e1", "00:15:00,1,", "00:30:00,1,1")
        ),
        ("01:00", "01:00:00,1,1"),
    ),
)
case(
    "arrival_lag_profile",
    [
        (1, 1, 4, 900_000_000, 604_800_000_000, 1, 1_800_000_000),
        (2, 1, 0, None, None, 0, 0),
    ],
    meter_readings=[
        *(reading(1, slot(n), 1.0, slot(2)) for n in range(3)),
        reading(1, slot(0), 1.0, make_timestamp("00:00", 7)),
        reading(1, make_timestamp("00:00", 7) + MICROSECOND, 1.0, slot(0)),
        reading(2, slot(0), 1.0, make_timestamp("00:00", 8)),
        reading(3, slot(0), 1.0),
    ],
)
case(
    "compare_time_bases",
    [(slot(-2), 1, 0, None, 1, -2), (slot(2), 1, 1, -2, 0, None)],
    meter_readings=[reading(1, slot(2) - MICROSECOND, -2.9, slot(2)), *loads({9: 1.0})],
)
case(
    "building_summary",
    [(1, 3, 2, 0.5, slot(0), slot(2), slot(0)), (2, 0, 0, None, None, None, slot(0))],
    meter_readings=loads({0: 1e15, 1: 2.9, 2: -1.9}),
    building_layouts=[layout(2)],
)
case(
    "energy_rollup",
    [
        ("day", SUNDAY, None, 1, 1, 1.0),
        ("day", MONDAY, None, 2, 2, 1.5),
        ("month", date(2024, 3, 1), None, 1, 1, 1.0),
        ("month", MONDAY, None, 2, 2, 1.5),
        ("week", date(2024, 3, 25), None, 1, 1, 1.0),
        ("week", MONDAY, None, 2, 2, 1.5),
    ],
    where="building_id IS NULL",
    meter_readings=[
        *loads({-1: 1_000.0, 0: 2_000.0}),
        *loads({0: 7.0}),
        *loads({0: -500.0}, 2),
    ],
)
case(
    "submeter_breakdown",
    [
        (1, "Sub_1", 12.5, 1.25),
        (1, "Unmetered", -2.5, -0.25),
        (2, "Unmetered", 0.0, None),
    ],
    meter_readings=[
        reading(1, slot(0), 10.0, Sub_1=25.0, Sub_2=nan),
        reading(1, slot(1), 10.0),
        reading(1, slot(2), None, Sub_1=99.0),
        reading(2, slot(0), 0.0),
    ],
)
case(
    "daily_peak_demand",
    [
        (1, SUNDAY, 1, 36.0, slot(-1), 36.0, 1.0, 36.0),
        (1, MONDAY, 3, 4.0, slot(1), -2.0, 0.5, 4.0),
        (1, TUESDAY, 1, 0.0, slot(96), 0.0, None, 4.0),
    ],
    meter_readings=loads({-1: 9_000.0, 0: -500.0, 1: 1_000.0, 2: 1_000.0, 96: 0.0}),
)
case(
    "coincident_peak",
    [(MONDAY, 1, slot(0), 4, 1, 0.25), (MONDAY, 2, slot(0), 4, 3, 0.75)],
    meter_readings=[*loads({0: 1.0, 1: 4.9}), *loads({0: 3.0}, 2)],
)
case(
    "top_consumers",
    [(MONDAY, rank, rank, 5, 1, 55) for rank in range(1, 11)],
    meter_readings=[reading(n, slot(0), 5 + n / 20) for n in range(1, 12)],
)
case(
    "weekly_load_profile",
    [(1, 1, 0, 4, 4.0, 2.5, 1.0, 10.0), (1, 7, 23, 1, 5.0, 5.0, 5.0, 5.0)],
    meter_readings=loads({-1: 5.0, 0: 1.0, 1: 2.0, 3: 10.0, 672: 3.0}),
)
case(
    "week_over_week_energy",
    [(1, MONDAY, 1, 3.0, 2.0, 1.5), (1, TUESDAY, 1, 1.0, 0.0, None)],
    meter_readings=loads({-672: 2.0, -670: 50.0, 0: 3.0, 1: 70.0, -576: 0.0, 96: 1.0}),
)
case(
    "load_duration_curve",
    [
        (1, 0, 4, 9.0),
        (1, 25, 4, 9.0),
        (1, 30, 4, 5.0),
        (1, 75, 4, 5.0),
        (1, 80, 4, 1.0),
    ],
    where="time_percent IN (0, 25, 30, 75, 80)",
    meter_readings=loads({0: 5.0, 1: 1.0, 2: 9.0, 3: 5.0}),
)
case(
    "load_spikes",
    [(1, slot(96), 14.5, 48, 10.0, 4.5)],
    meter_readings=[
        *loads(dict.fromkeys(range(48), 10.0) | {96: 14.5}),
        *loads(dict.fromkeys(range(48), 10.0) | {97: 99.0}, 2),
        *loads(dict.fromkeys(range(48), 10.0) | {48: 14.0}, 3),
    ],
)
case(
    "readings_with_temperature",
    [
        (1, slot(-1), 1.0, None, None),
        (1, slot(0), None, slot(0), 7.0),
        (1, slot(8), 1.0, slot(0), 7.0),
        (1, slot(8) + MICROSECOND, 1.0, None, None),
    ],
    meter_readings=[
        *loads({-1: 1.0, 0: nan, 8: 1.0}),
        reading(1, slot(8) + MICROSECOND, 1.0),
    ],
    climate_samples=[
        *((1, slot(0), "temperature", degrees) for degrees in (7.0, 6.0, nan)),
        (1, slot(1), "humidity", 50.0),
    ],
)
case(
    "meter_correlations",
    [
        (1, "Gen", "Sub_10", 3, 0.5),
        (1, "Gen", "Sub_2", 3, None),
        (1, "Sub_10", "Sub_2", 3, None),
    ],
    meter_readings=[
        reading(1, slot(n), float(n), Sub_10=wh, Sub_2=4.0)
        for n, wh in enumerate([1.0, 3.0, 2.0])
    ],
)
case(
    "validate_exports",
    [(1, True, 5, 1, 1, 1, 2, 1, slot(0), slot(0)), (2, False, 1, *[None] * 7)],
    export_lines=[
        *export(
            export_header((1,)),
            f"{DAY}T00:00:00Z;1",
            f"{DAY}T02:00:00+02:00;",
            "",
            "2024-02-30 00:00:00;x",
            f"{DAY} 00:00:00;NaN",
        ),
        *export("Timestamp", "x", export_id=2),
    ],
)
case(
    "catalog_drift",
    [
        (1, 1, "same", "", ""),
        (1, 2, "reordered", "", ""),
        (1, 3, "changed", "Sub_01", "Sub_1"),
        (1, 4, "new", "Gen", ""),
    ],
    export_lines=export(export_header((1, 1), (2, 2, 1), (3, "01"), (4,))),
    building_layouts=[
        layout(1, "Sub_1"),
        layout(2, "Sub_1", "Sub_2"),
        layout(3, "Sub_1"),
    ],
)
case(
    "layout_conformance",
    [(1, "Sub_1", 1, 1, 1, 1), (1, "Sub_9", None, 1, 0, 2), (2, "Sub_1", 1, 0, 0, 0)],
    meter_readings=[
        reading(1, slot(0), 1.0, Sub_1=1.0, Sub_9=2.0),
        reading(1, slot(1), 1.0, Sub_1=nan),
        reading(1, slot(2), 1.0),
    ],
    building_layouts=[layout(1, "Sub_1"), layout(2, "Sub_1")],
)
# (temperature, load, hours covered) per day. The last day is one hour below the minimum coverage.
DAYS = [(20.0, 100.0, 18), (13.5, 120.0, 18), (5.5, 200.0, 24), (0.0, 9_999.0, 17)]
HOURS = [
    (slot(96 * n + 4 * h), *day[:2])
    for n, day in enumerate(DAYS)
    for h in range(day[2])
]
case(
    "temperature_response",
    [(1, 3, 100.0, 10.0, 1.0)],
    meter_readings=[reading(1, ts, gen) for ts, _, gen in HOURS],
    climate_samples=[(1, ts, "temperature", degrees) for ts, degrees, _ in HOURS],
)
case(
    "retime_history",
    [
        (1, slot(0), as_utc("2025-01-01"), 1.0, 2.0),
        (
            1,
            slot(2) + 29 * MICROSECOND,
            as_utc("2025-01-01 00:02:00.000001"),
            None,
            None,
        ),
    ],
    meter_readings=[
        reading(1, slot(0), 15.0, Sub_1=30.0, Sub_2=inf),
        reading(1, slot(2) + 29 * MICROSECOND, nan),
    ],
)
case(
    "write_bounded_batches",
    [(1, 1, 96, slot(0), slot(94)), (1, 2, 1, slot(95), slot(95))],
    meter_readings=[*loads(dict.fromkeys(range(96))), *loads({0: None})],
)
case(
    "first_observation",
    [(slot(-4),)],
    archive_lines=[
        (1, 1, 1, "timestamp,Gen"),
        (1, 2, 1, f"{DAY} 00:00:00,1"),
        (1, 3, 1, f"{DAY} 01:00:00+02:00,1"),
    ],
)
case(
    "sort_chronologically",
    [(1, 2, slot(0), 2), (1, 3, slot(-4), 1), (2, 2, slot(0), 3)],
    export_lines=[
        *export(
            export_header((1,)), f"{DAY} 00:00:00;1", f"{DAY} 01:00:00+02:00;1", "bad"
        ),
        *export(export_header((1,)), f"{DAY}T00:00:00Z;1", export_id=2),
    ],
)
case(
    "extract_building_history",
    [(slot(0), 1, 1.5, 3.0, 2.0, None, None)],
    meter_messages=messages(
        ("00:00", "00:00:00, 01,1.5,2,3"), ("00:00", "00:00:00,11,9")
    ),
    building_layouts=[layout(1, "Sub_2", "Sub_12", "Sub_5"), layout(11)],
)
case(
    "export_to_averages",
    [(slot(-2), 7, -2), (slot(0), 7, -3), (slot(2), 7, -3)],
    export_lines=export(
        export_header((7,)), f"{DAY} 00:30:00;-3.9", f"{DAY} 00:29:59;-2.9"
    ),
)
case(
    "stream_event_time_mean",
    [(slot(-2), 1, 2, 1.5, 2), (slot(0), 1, 2, 1.5, 2)],
    meter_messages=messages(
        ("00:00", "00:00:00,1,1.9"), ("23:00", "02:15:00+02:00,1,2.9")
    ),
)
case(
    "stream_deduplicate_readings",
    [(1, slot(0), 2, make_timestamp("00:01"), None)],
    meter_messages=messages(
        ("00:02", "00:00:00,1,1"), ("00:01", "00:00:00Z,01,"), ("00:01", "00:00:00,1,3")
    ),
)
case(
    "stream_overload_alerts",
    [(slot(2), 1, 1, 11.0, 10.0)],
    meter_readings=loads({0: 1.0, 1: 10.0}),
    meter_messages=messages(("00:00", "00:00:00,1,9"), ("00:30", "00:30:00,1,11.9")),
)
case(
    "stream_load_with_temperature",
    [(slot(0), 1, 1, 5.0, 2, 1.5), (slot(4), 1, 1, 6.0, 0, None)],
    meter_messages=messages(("05:00", "00:59:59,1,5.5"), ("05:00", "01:00:00,1,6")),
    climate_samples=[
        (1, slot(n), "temperature", t) for n, t in ((0, 1.0), (3, 2.0), (8, 3.0))
    ],
)
case(
    "flush_idle_topic",
    [
        ("average", 1, slot(-2), 4.0),
        ("average", 1, slot(0), 4.0),
        ("average", 2, slot(0), 6.0),
        ("on_time", 1, slot(0), 4.0),
        ("silent", 1, make_timestamp("00:29:59"), None),
    ],
    options=(f"{DAY} 01:00:00",),
    meter_messages=messages(("00:29:59", "00:15:00,1,4"), ("00:30", "01:00:00,2,6")),
    building_layouts=[layout(1), layout(2)],
)
case(
    "ingest_changing_catalog",
    [(1, SUNDAY, 0, 0, 1, 2), (1, MONDAY, 2, 1, 1, 2)],
    meter_messages=messages(
        ("00:20", "00:00:00,1,1"),
        ("00:20", "00:14:59,1,50,7"),
        ("00:20", "00:15:00,1,2,7"),
    ),
    layout_additions=[(1, 1, slot(1), "Sub_4")],
)
case(
    "register_analyst_tables",
    [
        ("averages", 1, "Gen_Avg", 2, "bigint", 2, 2, 2.0),
        ("building1", 1, "Gen", 2, "double", 1, 1, 1.5),
        ("building1", 1, "Sub_10", 3, "double", 1, 0, None),
        ("history", 1, "Gen", 2, "double", 1, 1, 1.5),
    ],
    meter_messages=messages(("00:00", "00:00:00,1,1.5")),
    building_layouts=[layout(1, "Sub_10"), layout(2)],
)
case(
    "serve_total_load",
    [(slot(0), 3, 3.0, 2, 2.0)],
    mean_messages=messages(
        ("09:00", "00:00:00,1,-1"),
        ("01:00", "00:00:00,1,99"),
        ("01:00", "00:00:00,3,2"),
        ("01:00", "00:00:00,2,50"),
        ("01:00", "00:00:00Z,02,2"),
    ),
)
case(
    "roll_up_old_history",
    [
        (1, "Gen", SUNDAY, "hourly", 2, 3, 6.0, 1.0, 3.0),
        (1, "Gen", MONDAY, "raw", 2, 2, 9.0, 4.0, 5.0),
    ],
    options=(DAY,),
    meter_readings=loads({-9: nan, -5: 1.0, -4: 2.0, -1: 3.0, 0: 4.0, 1: 5.0}),
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    def run_case(query: str, data_dir):
        _, where, options, tables = CASES[query]
        tables = {
            "building_layouts": [layout(1)] * ("meter_messages" in tables)
        } | tables
        for table in TABLES:
            write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
        return collect_sorted_rows(
            QUERIES[query](spark, str(data_dir), *options).filter(where)
        )

    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_queries = [item.callspec.params["query"] for item in module_tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            query: pool.submit(run_case, query, tmp_path_factory.mktemp("case"))
            for query in selected_queries
        }


@pytest.mark.parametrize("query", CASES)
def test_query_matches_hand_computed_result(results, query):
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in CASES[query][0]
    ]
    assert results[query].result() == expected
