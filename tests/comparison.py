"""Compare Spark query results against their DuckDB reference SQL."""

import importlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattloom.sources.dataset import TABLES


def get_reference_sql(query) -> str | None:
    """Return the reference SQL for `query`, or None if it has none."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{pattern}')")
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual = _canonicalize(actual)
    expected = _canonicalize(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.schema.names:
        left, right = actual[name], expected[name]
        is_equal = pc.fill_null(pc.equal(left, right), False).to_numpy()
        is_equal = is_equal | pc.and_(left.is_null(), right.is_null()).to_numpy()
        if pa.types.is_floating(left.type):
            is_equal |= np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9
            )
        mismatches = np.flatnonzero(~is_equal)[:3]
        assert not len(mismatches), (
            name,
            actual.take(mismatches).to_pylist(),
            expected.take(mismatches).to_pylist(),
        )


def _canonicalize(table: pa.Table) -> pa.Table:
    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type) and data_type.tz:
            return pa.timestamp("us", "UTC")
        is_string = pa.types.is_large_string(data_type) or pa.types.is_string_view(
            data_type
        )
        return pa.string() if is_string else data_type

    table = table.cast(
        pa.schema((field.name, normalize_type(field.type)) for field in table.schema)
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
