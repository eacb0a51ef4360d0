"""Test helpers for result comparison and fault injection."""

import math
import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

import storemetrics
from storemetrics.jobs import JOBS
from storemetrics.sources import folders
from tests.shops import TABLES

_SQL_FILES = Path(storemetrics.__file__).parent.glob("*/sql/*.sql")
SQL = {
    path.stem: path.read_text(encoding="utf-8")
    for path in _SQL_FILES
    if path.stem in JOBS
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted ascending with nulls first. For a DataFrame, select `columns` if given."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    records = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert result_df.columns == expected.column_names
    actual_rows = rows(result_df)
    expected_rows = rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _values_match(value, other) -> bool:
    both_floats = isinstance(value, float) and isinstance(other, float)
    return math.isclose(value, other, rel_tol=1e-12) if both_floats else value == other


@contextmanager
def stopping(at: set[int], after_publishing: bool = False):
    """Raise `SimulatedCrash` on the store commits numbered in `at` (1-based), after their data is written."""
    original_publish = folders.publish_text
    commit_counter = count(1)

    def publish_with_crash(*args):
        should_crash = next(commit_counter) in at
        if after_publishing or not should_crash:
            original_publish(*args)
        if should_crash:
            raise SimulatedCrash

    with patch.object(folders, "publish_text", publish_with_crash):
        yield


@contextmanager
def unreadable(*folders_to_spoil: Path):
    """Temporarily corrupt the existing Parquet files in the given directories so that reading them fails."""
    parquet_files = (
        file
        for root in folders_to_spoil
        for file in root.rglob("*.parquet")
        if file.is_file()
    )
    backups = {file: (file.read_bytes(), file.stat()) for file in parquet_files}
    assert backups

    def write_preserving_timestamps(
        file: Path, content: bytes, original_stat: os.stat_result
    ) -> None:
        file.write_bytes(content)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    for file, (content, original_stat) in backups.items():
        write_preserving_timestamps(file, bytes(len(content)), original_stat)
    try:
        yield
    finally:
        for file, (content, original_stat) in backups.items():
            write_preserving_timestamps(file, content, original_stat)
