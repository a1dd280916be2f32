"""Helpers for building inputs and comparing results."""

import math
import uuid
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from netsluice.operators import skew
from netsluice.sources.datasets import SCHEMAS


def force_large_input_paths(monkeypatch) -> None:
    """Lower the skew and broadcast thresholds so small inputs exercise the large-input code paths."""
    monkeypatch.setattr(skew, "ROWS_PER_SHARE", 3)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)


def at(text: str) -> datetime:
    """Parse an ISO timestamp as UTC. Time-only values default to the date 2026-09-30."""
    return datetime.fromisoformat(
        text if "-" in text else f"2026-09-30 {text}"
    ).replace(tzinfo=UTC)


def flow(
    ts="10:00:00",
    src="10.0.0.1",
    dst="10.0.0.2",
    size=100,
    packets=1,
    port=443,
    protocol="TCP",
    stored=None,
):
    """Build a stored flow record with defaults for any unspecified fields."""
    ts = at(ts) if isinstance(ts, str) else ts
    return (
        ts,
        src,
        dst,
        40_000,
        port,
        protocol,
        size,
        packets,
        at(stored) if stored else ts,
    )


def to_arrow_table(rows, schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def append_parquet_file(folder, rows, schema) -> None:
    """Atomically write `rows` to a new Parquet file in `folder`."""
    folder = Path(folder)
    name = f"{uuid.uuid4().hex}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, schema), folder / f".{name}")
    (folder / f".{name}").rename(folder / name)


def write_dataset(folder: Path, tables: dict[str, list[tuple]], files: int = 3) -> str:
    """Write a dataset, distributing each table's rows round-robin across files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        for index in range(files):
            append_parquet_file(
                folder / f"{name}.parquet", tables.get(name, [])[index::files], schema
            )
    return str(folder)


def collect_rows(result) -> list[tuple]:
    """Collect the rows of a DataFrame or an Arrow table as tuples, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if not isinstance(result, pa.Table):
        return [tuple(row) for row in result]
    utc = pa.timestamp("us", "UTC")
    return list(
        zip(
            *(
                (c.cast(utc) if pa.types.is_timestamp(c.type) else c).to_pylist()
                for c in result.columns
            )
        )
    )


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    """Read a dataset table without Spark, with columns in schema order."""
    return collect_rows(
        pq.read_table(f"{data_dir}/{name}.parquet", columns=SCHEMAS[name].names)
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(collect_rows(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _row_sort_key(row: tuple) -> list:
    return sorted(
        (isinstance(value, float), index, value)
        for index, value in enumerate(row)
        if value is not None
    )


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return actual == wanted
