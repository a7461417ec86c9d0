"""Generate a small synthetic dataset of edge cases, including deliberately malformed records."""

import math
import random
from datetime import timedelta
from pathlib import Path

from tests.builders import export_header, layout, reading, write_table
from wattloom.functions.times import as_utc

NAN, INF = math.nan, math.inf
LONGEST_ID = 999_999_999_999_999_999
START = as_utc("2024-10-25")
T = "2024-11-03 19:00:00"

EDGE_CASE_TIMESTAMPS = [
    *("2024-11-03T19:00:00Z", "2024-11-03T14:00:00-05:00", "2024-11-04 13:00:00+18:00"),
    *(
        "2024-11-03 19:00:00.5",
        "2024-11-03T19:00:00.000001-00:00",
        "2024-11-04T00:45:00+05:45",
    ),
    *(
        "2024-03-10 02:30:00",
        "2024-11-03 01:30:00",
        "2024-02-29 00:00:00",
        "2000-01-01 00:00:00",
    ),
    *("2025-11-03 19:00:00", "1970-01-01T00:10:00+05:00", "0001-01-01 00:00:00"),
    *("9999-12-31 23:59:59.999999", "1582-10-10 12:00:00"),
    *(
        "2023-02-29 00:00:00",
        "2024-11-03 24:00:00",
        "2024-11-03 23:59:60",
        "2024-13-01 00:00:00",
    ),
    *(
        f"{T}+18:01",
        f"{T}+05:60",
        f"{T}.1234567",
        f"{T}.",
        f"{T}z",
        f"{T}+0100",
        f" {T}",
        f"{T} ",
    ),
    *(
        "2024-11-03t19:00:00",
        "2024-11-03",
        "12:30",
        "6443",
        "now",
        "",
        "２０２４-11-03 19:00:00",
    ),
]
EDGE_CASE_NUMBERS = [
    *(
        "",
        "  ",
        " 7.5 ",
        "+3",
        "-12.5",
        "-0.0",
        "0.49999999999999994",
        "2.5",
        "1e3",
        "1.5E-2",
    ),
    *("007", "3000000000.9", "12345678.5", "0.0001", "1e-400", "0e999"),
    *(
        "1e15",
        "-1000000000000000",
        "1e400",
        "NaN",
        "Infinity",
        "512.0d",
        "0x10",
        ".5",
        "5.",
        "1e",
    ),
    *("1 2", "--1", "\t", "1.0\t", "١٢", "1\r2", "1\n"),
]
EDGE_CASE_IDS = [
    "02",
    " 2 ",
    "0",
    "+2",
    "2.0",
    "-2",
    "",
    "x",
    "9",
    "10",
    str(LONGEST_ID),
    "0" * 18 + "2",
]


def write_edge_case_tables(data_dir: Path) -> None:
    rng = random.Random(7)
    tables = {
        "meter_readings": _generate_readings(rng),
        "building_layouts": [
            layout(0),
            layout(1, "Sub_12", "Sub_2", "Sub_7"),
            layout(2, "Sub_10", "Sub_9"),
            layout(3),
            layout(4, "Sub_1", "Sub_01", "Sub_40"),
            layout(5, "Sub_1"),
            layout(LONGEST_ID, "Sub_3"),
        ],
        "layout_additions": [
            (9, 3, as_utc("2024-11-04 00:00:00"), "Sub_8"),
            (2, 3, as_utc("2024-11-04 00:00:00"), "Sub_6"),
            (1, 3, as_utc("2024-11-05 00:00:00"), "Sub_6"),
            (3, 2, as_utc("2024-11-01 00:00:00"), "Sub_9"),
            (4, 2, as_utc("2030-01-01 00:00:00"), "Sub_5"),
            (5, 9, as_utc("2024-11-01 00:00:00"), "Sub_1"),
            (6, 1, as_utc("2024-11-01 00:00:00"), "Gen"),
        ],
        "meter_messages": _messages(rng),
        "mean_messages": _generate_mean_messages(rng),
        "export_lines": _generate_export_lines(),
        "archive_lines": _generate_archive_lines(),
        "climate_samples": _generate_samples(rng),
    }
    for table, rows in tables.items():
        rng.shuffle(rows)
        for part in range(2):
            write_table(
                data_dir / f"{table}.parquet" / f"{part}.parquet", table, rows[part::2]
            )


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for slot in range(10 * 96):
        slot_ts = START + timedelta(minutes=15 * slot)
        baseline = (
            1000 + 400 * math.sin(slot * math.pi / 48) + (900 if slot > 450 else 0)
        )
        for _ in range(3):
            reading_ts = slot_ts + timedelta(microseconds=rng.randrange(900_000_000))
            arrival = reading_ts + timedelta(
                seconds=rng.choice([0, 1, 2, 700, 90_000, -30])
            )
            gen = round(baseline + rng.gauss(0, 30), 1) * (
                40 if rng.random() < 0.004 else 1
            )
            rows.append(
                reading(
                    1,
                    reading_ts,
                    gen,
                    arrival,
                    Sub_12=gen / 4,
                    Sub_2=rng.random(),
                    Sub_7=5.0,
                )
            )
        if slot % 100 > slot // 100 + 1:
            gen = (
                77.7
                if 130 <= slot < 138 or 230 <= slot < 237
                else float(round(baseline))
            )
            gen = rng.choice([gen] * 40 + [None, NAN, INF, -INF]) if slot > 300 else gen
            subs = {
                "Sub_9": rng.choice([1.5, 900.5, None, NAN]),
                "Sub_10": baseline / 2,
                "Sub_77": INF,
            }
            rows.append(reading(2, slot_ts, gen, rng.choice([None, slot_ts]), **subs))
        if slot < 400:
            rows.append(
                (3, slot_ts, slot_ts, rng.choice([0.0, -0.0]), rng.choice([None, []]))
            )
            rows.append(reading(-8, slot_ts, -float(slot % 7), slot_ts))

    base_ts = as_utc(T)
    rows += [reading(1, base_ts, 512.5, base_ts, Sub_2=1.0)] * 2_500
    rows += [
        reading(2, base_ts, gen, ts)
        for gen in (1.0, 2.0, NAN)
        for ts in (None, base_ts)
    ]
    rows += [
        reading(2**63 - 1, base_ts, None),
        reading(LONGEST_ID, base_ts, 2.5, base_ts, Sub_3=3.0),
    ]
    rows += [
        reading(6, base_ts + timedelta(hours=n), 10.0 * (n == 0), base_ts)
        for n in range(10)
    ]
    extremes = [
        1e15,
        -1e15,
        999_999_999_999_999.9,
        3e9,
        1e7,
        1.25e-5,
        0.001,
        2e23,
        -(2.0**-44),
    ]
    for n, value in enumerate(extremes):
        rows.append(
            reading(
                4,
                as_utc("2001-01-01") + timedelta(days=40 * n),
                value,
                base_ts,
                Sub_01=value,
            )
        )
    for ts_str in (
        "1969-12-31 23:59:59.999999",
        "1969-12-31 22:00:00",
        "2024-03-10 02:30:00",
    ):
        rows.append(reading(0, as_utc(ts_str), -2.5, base_ts))
    return rows


def _messages(rng: random.Random) -> list[tuple]:
    start, messages = as_utc("2024-11-03 18:00:00"), []
    for step in range(600):
        event_ts = start + timedelta(minutes=5 * step)
        delay = timedelta(
            seconds=rng.choice([0, 1, 1, 900, 1800, 3000, 3600, 5400, 90_000])
        )
        ts_str = f"{event_ts:%Y-%m-%d %H:%M:%S}"
        messages.append(
            (event_ts + delay, f"{ts_str},1,{rng.uniform(-50, 2600):.2f},1.0,,3.5")
        )
        if step % 60 < 30 and step % 10 == 0 and step < 500:
            jitter = timedelta(microseconds=step % 20 // 10)
            messages.append(
                (event_ts + jitter, f"{ts_str},2,{rng.choice(['', step, 1e4])}")
            )
        if step % 11 == 0:
            messages.append((event_ts, f"{ts_str},3,{step}" + ",4.5" * (step % 4)))

    texts = [f"{ts},2,1.0,2.0" for ts in EDGE_CASE_TIMESTAMPS] + [
        f"{T},{i},1.0,2.0" for i in EDGE_CASE_IDS
    ]
    texts += [
        text for n in EDGE_CASE_NUMBERS for text in (f"{T},4,{n},1", f"{T},4,1,{n},2,3")
    ]
    texts += [
        T,
        f"{T},2",
        f"{T},2,",
        f"{T},2,,,",
        f"{T},2,,,,",
        f"{T},2,1.0\r\n\n",
        f"\ufeff{T},2,1",
    ]
    texts += [
        f"{T},0,5",
        f"{T},9,1,2,3,4",
        f"{T},2,{'1' * 30_000}",
        f"{T},2" + ",1.0" * 20_000,
        "",
        "7",
    ]
    messages += [(as_utc(T), text) for text in texts]
    payloads = [(arrival, text.encode()) for arrival, text in messages]
    payloads += [
        (as_utc(T), raw)
        for raw in (None, b"\xff", f"{T},2,".encode() + b"\xed\xa0\x80")
    ]
    return _assign_message_ids(rng, payloads)


def _generate_mean_messages(rng: random.Random) -> list[tuple]:
    texts = [f"{ts},2,1.5" for ts in EDGE_CASE_TIMESTAMPS] + [
        f"{T},{i},-2.5" for i in EDGE_CASE_IDS
    ]
    texts += [f"{T},4,{n}" for n in EDGE_CASE_NUMBERS] + [
        f"{T},4",
        f"{T},4,1,",
        f"4,1.0,{T}",
        f"{T},5,1\r\n",
    ]
    payloads = [text.encode() for text in texts] + [None, b"\xc0\x80"]
    return _assign_message_ids(
        rng, [(START + timedelta(rng.randrange(2)), raw) for raw in payloads]
    )


def _assign_message_ids(rng: random.Random, payloads: list[tuple]) -> list[tuple]:
    ids = rng.sample(range(10**15), len(payloads))
    messages = [(message_id, *payload) for message_id, payload in zip(ids, payloads)]
    return messages + messages[::-3]


def _generate_export_lines() -> list[tuple]:
    main = "{}_Main Meter_Active energy"
    sub = "{}_Sub Meter Id{}_Active energy"
    line = "2024-11-03T01:45:00-04:00;1.5;2.5;3.5"
    files = [
        [
            export_header((2, 9), (9,)) + "\r\n",
            *_generate_wide_lines(";"),
            export_header((2, 9), (9,)),
        ],
        [export_header((9, 4, 1)), "2024-11-03T01:00:00-05:00;;;", line + "\r", line],
        [
            f"Timestamp;{main.format('02')};{sub.format(2, 9)};{sub.format('002', 10)}",
            line,
        ],
        [export_header((4, 1, "01")), line],
        [export_header((1, 12, 2, 7), (LONGEST_ID, 5, 3))],
        [export_header((2, 1), (2,)), line],
        [export_header((2, 1, 1)), line],
        [f"Timestamp;{main.format(2)};{main.format(3)};{sub.format(2, 1)}", line],
        [f"Timestamp;{sub.format(2, 1)};{main.format(2)};{main.format(3)}", line],
        [export_header((2, 1)) + ";2_Temperature", line],
        [export_header((2, 1, 3)).lower(), line],
        [export_header((2, 1)) + ";", line],
        [export_header((" 2", 1, 3)), line],
        [export_header((10**18, 1, 3)), line],
        ["\ufeff" + export_header((2, 1, 3)), line],
        ["Timestamp", T],
        [""],
    ]
    rows = [
        (i, n, text) for i, lines in enumerate(files) for n, text in enumerate(lines, 1)
    ]
    return rows + [
        (2**40, 2, export_header((2,))),
        (2**40, 3, f"{T};1"),
        (3, 70_000, line),
    ]


def _generate_archive_lines() -> list[tuple]:
    header = "timestamp,Gen,Sub_1,Gen"
    files = [
        [header + "\r", *_generate_wide_lines(","), header],
        ["timestamp,Gen,Gen,Sub_2,Sub_2", f"{T},1,2,3,4", f"{T}.000016,,, ,"],
        ["timestamp,Gen"],
        ["timestamp,Sub_1,Gen", f"{T},1,2"],
        ["timestamp,Gen,General", f"{T},1,2"],
        ["timestamp", T],
    ]
    rows = [
        (i, n, n % 2 + 5, text)
        for i, lines in enumerate(files)
        for n, text in enumerate(lines, 1)
    ]
    return rows + [(99, 2, 1, f"{T},1")]


def _generate_wide_lines(separator: str) -> list[str]:
    rows = [(ts, "1.5", "", "-3.5") for ts in EDGE_CASE_TIMESTAMPS]
    rows += [
        (f"2024-11-02 00:{i:02d}:00", n, "2", "3")
        for i, n in enumerate(EDGE_CASE_NUMBERS)
    ]
    rows += [
        (T, "", "", ""),
        (T, "1", "2"),
        (T, "1", "2", "3", ""),
        ("",),
        (T, "1204,5", "2", "3"),
    ]
    return [separator.join(row) for row in rows]


def _generate_samples(rng: random.Random) -> list[tuple]:
    rows = []
    for hour in range(12 * 24):
        sample_ts = START + timedelta(hours=hour)
        if hour % 50 > 3:
            jittered_ts = sample_ts + timedelta(seconds=rng.randrange(600))
            rows.append(
                (1, jittered_ts, "temperature", round(18 - hour / 20 + rng.random(), 1))
            )
            rows.append((3, sample_ts, "temperature", 10 + hour / 50))
        if hour % 24 not in (5, 6, 7):
            rows += [
                (2, sample_ts, "temperature", value)
                for value in (20.0, 21.0, 21.0, NAN, None)
            ]
        rows.append(
            (
                7,
                sample_ts,
                rng.choice(["humidity", "Temperature", "temperature", ""]),
                -0.0,
            )
        )
    return rows
