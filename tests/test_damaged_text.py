"""Fuzz tests comparing queries with the reference SQL on corrupted messages and export files.

All test data is synthetic and deliberately corrupted.
"""

import random

import pytest

from tests.builders import make_timestamp, export_header, layout, write_table
from tests.comparison import assert_same_rows, run_sql, get_reference_sql
from wattloom.plans.registry import QUERIES
from wattloom.sources.dataset import TABLES

TIMES = ["2024-02-29 23:59:59", "2024-11-03T01:30:00.25-04:00", "2024-12-31T19:00:00Z"]
NUMBERS = ["870.0", "-3", "+1.5e3", "", " 42.5 ", "99999999999999.5", "9E14"]
NOISE_CHARS = "0123456789" * 2 + ",;.+-: eET_Z\r\n\t\x00é"


def corrupt_text(rng: random.Random, text: str) -> str:
    """Insert, replace or remove up to two characters, leaving any leading year intact."""
    for _ in range(rng.randrange(3)):
        pos = rng.randrange(4, len(text) + 1)
        inserted = rng.choice(NOISE_CHARS) * rng.randrange(2)
        text = text[:pos] + inserted + text[pos + rng.randrange(2) :]
    return text


@pytest.fixture(scope="module")
def damaged_data(tmp_path_factory):
    rng = random.Random(11)
    data_dir = tmp_path_factory.mktemp("damaged")

    def make_line(separator: str, *middle_fields: str, n_numbers: int) -> str:
        fields = [rng.choice(TIMES), *middle_fields, *rng.choices(NUMBERS, k=n_numbers)]
        return corrupt_text(rng, separator.join(fields))

    def make_header() -> str:
        names = export_header((1, 1, 2), (11, 1)).split(";")
        shuffled = ";".join(names[:2] + rng.choices(names[1:], k=3))
        return corrupt_text(rng, shuffled)

    messages = [
        (
            n,
            make_timestamp("00:00"),
            make_line(",", "12", n_numbers=rng.randrange(4)).encode(),
        )
        for n in range(20_000)
    ]
    tables = {
        "building_layouts": [
            layout(12, "Sub_2", "Sub_1"),
            layout(1),
            layout(2, "Sub_5"),
        ],
        "meter_messages": messages,
        "mean_messages": messages,
        "export_lines": [
            (export_id, n, make_header() if n == 1 else make_line(";", n_numbers=4))
            for export_id in range(2_000)
            for n in range(1, 12)
        ],
    }
    for table in TABLES:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "parse_readings",
        "unified_history",
        "average_rows",
        "normalize_export",
        "split_by_building",
    ],
)
def test_query_matches_reference_sql_on_corrupted_input(spark, damaged_data, name):
    result = QUERIES[name](spark, damaged_data).toArrow()
    assert result.num_rows > 100
    assert_same_rows(result, run_sql(get_reference_sql(QUERIES[name]), damaged_data))
