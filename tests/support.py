"""Test helpers for comparing results with DuckDB and building small input datasets."""

import io
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tollkeep.errors import MissingHistoryError
from tollkeep.operators.deltas import filter_changed_since
from tollkeep.runtime import create_small_dataframe
from tollkeep.tables import Table

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
_LINE_END = re.compile(r"\r?\n|\Z")
_WELL_FORMED = re.compile(r'(("([^"]|"")*"|[^",\r\n]*),)*("([^"]|"")*"|[^",\r\n]*)')


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that two multisets of rows are equal, comparing floats within a tolerance and other values exactly."""

    def get_row_key(row: Sequence) -> tuple:
        hashable = (tuple(value) if isinstance(value, list) else value for value in row)
        return tuple(
            "a float" if isinstance(value, float) else value for value in hashable
        )

    def group_floats_by_key(rows: list[Sequence]) -> dict[tuple, list[list[float]]]:
        grouped: dict[tuple, list[list[float]]] = {}
        for row in rows:
            grouped.setdefault(get_row_key(row), []).append(
                [value for value in row if isinstance(value, float)]
            )
        return grouped

    actual, expected = list(actual), list(expected)
    actual_counts = Counter(map(get_row_key, actual))
    expected_counts = Counter(map(get_row_key, expected))
    unexpected = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert (
        not unexpected and not missing
    ), f"unexpected rows {unexpected}, missing rows {missing}"

    expected_floats = group_floats_by_key(expected)
    for key, floats in group_floats_by_key(actual).items():
        for actual_values, expected_values in zip(
            sorted(floats), sorted(expected_floats[key]), strict=True
        ):
            within_tolerance = (
                math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-12)
                for a, b in zip(actual_values, expected_values, strict=True)
            )
            assert all(
                within_tolerance
            ), f"{key}: {actual_values} differs from {expected_values}"


def assert_matches_sql(result_df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that column names, types and rows match a DuckDB query over the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
        assert (
            result_df.dtypes == expected_dtypes
        ), f"{result_df.dtypes} differs from {expected_dtypes}"
        assert_same_rows(result_df.collect(), expected.fetchall())


def make_df(
    spark: SparkSession, schema: Mapping[str, str], *rows: Mapping[str, object]
) -> DataFrame:
    """Build a DataFrame from dictionaries, casting values to ``schema``. Missing columns are null."""
    string_rows = [
        [None if row.get(name) is None else str(row[name]) for name in schema]
        for row in rows
    ]
    string_df = create_small_dataframe(
        spark, string_rows, ", ".join(f"`{name}` string" for name in schema)
    )
    return string_df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items())
    )


class InMemoryTables:
    """Test double that serves source or history tables from DataFrames keyed by table name."""

    def __init__(self, **frames: DataFrame):
        self.frames = frames

    def source(self, table_name: str) -> DataFrame:
        return self.frames[table_name]

    def changed_rows(self, table_name: str, watermark: datetime) -> DataFrame:
        return filter_changed_since(self.source(table_name), watermark)

    def history(self, table: Table) -> DataFrame:
        if table.name not in self.frames:
            raise MissingHistoryError(table.name)
        return self.frames[table.name]


def read_csv_lines(directory: str | Path) -> list[str]:
    """Read the lines of a directory's CSV part files in name order, keeping only the first header."""
    parts = [
        path.read_text().splitlines()
        for path in sorted(Path(directory).glob("part-*.csv"))
    ]
    return parts[0] + [line for lines in parts[1:] for line in lines[1:]]


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Map every file under ``directory`` to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def write_files(directory: Path, files: Mapping[str, str]) -> str:
    """Write text files under ``directory`` without newline translation and return the directory path."""
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def split_csv_records(files: Mapping[str, str]) -> Iterator[tuple[str, int, str, bool]]:
    """Split ``.csv`` files into numbered records by matching the shortest well-formed sequence of lines."""
    for path, content in files.items():
        remaining, record_index = (
            content.removeprefix("\ufeff") if path.endswith(".csv") else ""
        ), 0
        while remaining:
            valid_ends = (
                end
                for end in _LINE_END.finditer(remaining)
                if _WELL_FORMED.fullmatch(remaining, 0, end.start())
            )
            first_valid_end = next(valid_ends, None)
            end = first_valid_end or _LINE_END.search(remaining)
            if end.start():
                yield path, record_index, remaining[: end.start()], bool(
                    first_valid_end
                )
                record_index += 1
            remaining = remaining[end.end() :]


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


class SimulatedCrash(Exception):
    """Raised by tests to simulate a job failure at a specific point."""
