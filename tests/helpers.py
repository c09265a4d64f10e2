"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import io
import json
import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from snagmill.plans import sql
from snagmill.sources.schemas import SCHEMAS
from snagmill.sources.store import Store

START_TIME = datetime(2026, 3, 30, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_arrow_table(name: str, rows: list[dict[str, Any]]) -> pa.Table:
    """Build an Arrow table with the named source table's schema. Omitted columns are null."""
    fields = [field.split() for field in SCHEMAS[name].split(",")]
    return pa.Table.from_pylist(
        rows, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    )


def read_rows(data_dir: str, name: str) -> list[dict[str, Any]]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_stored_text(data_dir: Path) -> str:
    """Return the contents of all Parquet part files under a directory as a single string."""
    return "".join(
        str(pq.read_table(file).to_pylist())
        for file in data_dir.rglob("part-*.parquet")
    )


def make_form_post(
    request_id: int, seconds: float, client_ip: str | None = None, **fields: Any
) -> dict[str, Any]:
    """Build a synthetic request that passes screening. Each request has a unique client by default."""
    body = {
        "title": "Leaking tap",
        "text": "The tap leaks all day",
        "facility": "Hall",
        "category": "Water",
    }
    return {
        "request_id": request_id,
        "received_at": at(seconds),
        "real_ip": client_ip or f"client-{request_id}",
        "content_type": "application/json",
        "body": json.dumps({**body, "rating": 3, **fields}),
    }


def append_source_file(data_dir: Path, name: str, rows: list[dict[str, Any]]) -> None:
    """Atomically add one file to a source table, so that a stream never reads a partial file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), table_dir / "_incoming")
    (table_dir / "_incoming").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def stopping_before(output: str) -> Iterator[None]:
    """Inject a failure just before ``output`` is committed, and assert that the enclosed job raises it."""
    original_publishing = Store.publishing

    @contextmanager
    def fail_before_commit(
        store: Store, name: str, part: str | None = None
    ) -> Iterator[str]:
        with original_publishing(store, name, part) as path:
            yield path
            if name == output:
                raise OSError("stopped by the test")

    with mock.patch.object(Store, "publishing", fail_before_commit), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def simulate_earlier_run() -> AbstractContextManager:
    """Return a context whose writes are afterwards treated as the output of a previous run."""
    return mock.patch("snagmill.sources.store._written_in_this_run", set())


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan, including adaptive query execution (AQE) changes."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().split("== Initial Plan ==")[0]


def run_named_query(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named SQL query in DuckDB against the tables in ``data_dir``."""
    return run_sql(sql.load_query(name), data_dir)


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(statement).to_arrow_table()


def to_indexed_pandas(
    result: DataFrame | pa.Table, index: str | list[str]
) -> pd.DataFrame:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.to_pandas().set_index(index, verify_integrity=True).sort_index()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]

    def sort_key(row: tuple) -> tuple[str, str]:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), repr(
            [round(value, 6) + 0 for value in row if isinstance(value, float)]
        )

    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def _values_equal(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and comparing floats within a tolerance."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    row_pairs = zip(_sorted_rows(actual), _sorted_rows(expected))
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in row_pairs
        if not all(map(_values_equal, actual_row, expected_row))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first {mismatches[0][0]}, expected {mismatches[0][1]}"
