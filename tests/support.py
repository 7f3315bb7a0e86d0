"""Helpers for comparing results against DuckDB and building small tables of synthetic data."""

import math
import os
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.frames import schema_of, create_literal_df
from tallyhouse.queries.snapshot import TABLE_SCHEMAS
from tallyhouse.sources.csv_files import DatedFiles
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Change, ProgressMarker, Warehouse

NOW = datetime(2025, 9, 30, 23, 59, 59, tzinfo=UTC)


def get_snapshot_path(scale: str) -> str:
    """Return the snapshot path for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, snapshot_dir: str) -> pa.Table:
    """Run a DuckDB query against a snapshot's tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(snapshot_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: pa.Table, sql: str, snapshot_dir: str, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match DuckDB, with 1e-9 relative tolerance for doubles."""
    expected = run_sql(sql, snapshot_dir)
    actual_cols, expected_cols = (
        [f"{f.name} {f.type}" for f in table.schema] for table in (result, expected)
    )
    assert (
        actual_cols == expected_cols
    ), f"columns differ: {set(actual_cols) ^ set(expected_cols) or 'in their order'}"
    assert_same_rows(_to_tuples(result), _to_tuples(expected), ordered)


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that two lists contain the same rows, within floating-point tolerance."""
    if not ordered:
        actual = sorted(actual, key=_row_sort_key)
        expected = sorted(expected, key=_row_sort_key)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"\n{row}\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, with timestamps in UTC."""
    rows = _to_tuples(df.select(*columns or ["*"]).toArrow())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Collect a column's values, sorted with nulls first."""
    return [value for (value,) in collect_sorted_rows(df, column)]


def make_raw_transactions(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one raw transaction per override dict, defaulting to valid values and a unique customer."""
    rows = (
        {
            "ingest_seq": i,
            "transaction_id": f"T{i}",
            "bank_id": "B1",
            "customer_id": f"C{i}",
            "transaction_type": "PAYMENT",
            "amount": "10.00",
            "transaction_date": "2025-09-01 12:00:00",
            "description": "groceries",
            **override,
        }
        for i, override in enumerate(overrides)
    )
    return create_literal_df(spark, rows, TABLE_SCHEMAS["raw_transactions"])


def make_daily_volumes(
    spark: SparkSession,
    start: date = date(2025, 9, 1),
    **banks: list[float | str | None],
) -> DataFrame:
    """Build daily bank aggregates with the given volumes on consecutive days; None skips a day."""
    rows = (
        {
            "bank_id": bank_id,
            "transaction_date": start + timedelta(offset),
            "total_volume": Decimal(str(volume)),
            "transaction_count": 1,
            "unique_customers": 1,
        }
        for bank_id, volumes in banks.items()
        for offset, volume in enumerate(volumes)
        if volume is not None
    )
    return create_literal_df(spark, rows, TABLE_SCHEMAS["daily_bank_aggregates"])


def run_cases_concurrently(
    request: pytest.FixtureRequest, param_name: str, run_case: Callable
) -> dict[object, Future]:
    """Run a module's selected test cases concurrently, since small jobs leave cores idle."""
    cases = dict.fromkeys(
        item.callspec.params[param_name]
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(run_case, case) for case in cases}


def write_landing_file(landing: DatedFiles, day: date, *records: str) -> None:
    """Write a daily CSV file with the given records to the landing folder."""
    header = ",".join(schema_of(landing.columns).names)
    landing.folder.write_text(landing.name(day), "\n".join([header, *records]))


def write_landing_files_with_one_bad_header(
    landing: DatedFiles, start_date: date
) -> list[date]:
    """Write three daily files, swapping the first two columns in the second file."""
    days = [start_date + timedelta(offset) for offset in range(3)]
    for day in days[::2]:
        write_landing_file(landing, day, f"T1,B1,C1,,5,{day},")
    first_col, second_col, *other_cols = schema_of(landing.columns).names
    swapped_csv = (
        f"{','.join([second_col, first_col, *other_cols])}\nB1,T1,C1,,5,{days[1]},"
    )
    landing.folder.write_text(landing.name(days[1]), swapped_csv)
    return days


def collect_table_rows(
    warehouse: Warehouse, tables: Iterable[Table]
) -> dict[str, list[tuple]]:
    """Collect each table's rows without surrogate IDs, which are only checked for uniqueness."""
    rows_by_table = {}
    for table in tables:
        rows = collect_sorted_rows(warehouse.read(table))
        if table.schema.names[0] == "id":
            assert len({row[0] for row in rows} - {None}) == len(rows)
            rows = [row[1:] for row in rows]
        rows_by_table[table.name] = sorted(rows, key=_row_sort_key)
    return rows_by_table


def run_with_commit_failures(warehouse: Warehouse, job: Callable[[], object]) -> int:
    """Retry a job, injecting a failure before and then after each commit. Return the failure count."""
    original_commit, failures = warehouse.commit, []

    def failing_commit(*changes: Change) -> None:
        commit_key = [
            change if isinstance(change, ProgressMarker) else change.table.name
            for change in changes
        ]
        if failures.count(commit_key) > 0:
            original_commit(*changes)
        if failures.count(commit_key) < 2:
            failures.append(commit_key)
            raise InterruptedError("stopped by the test")

    with patch.object(warehouse, "commit", failing_commit):
        while True:
            try:
                warehouse.refresh()
                job()
                return len(failures)
            except (InterruptedError, StreamingQueryException) as error:
                assert "stopped by the test" in str(error)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row: tuple) -> list:
    return [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
