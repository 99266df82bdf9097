"""Test helpers for comparing results and inspecting query plans and output files."""

import math
from collections import Counter
from pathlib import Path
from urllib.parse import unquote

import duckdb
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.duckdb_sql import with_shared_views
from orderlake.sources.tables import ParquetTable
from tests.samples import SCHEMAS

DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


class FailingAppendTable(ParquetTable):
    """A table that simulates a partial write: ``append`` writes one row and then raises."""

    def append(self, df, counter=None, cluster=True):
        super().append(df.limit(1), counter, cluster)
        raise OSError("made-up loss of the store")


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the archived tables registered as views."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return conn


def fetch_sql_rows(query: str, data_dir: str | Path) -> list[tuple]:
    """Run a DuckDB query against the archived tables and shared views, and return its rows."""
    with connect_duckdb(data_dir) as conn:
        return conn.sql(with_shared_views(query)).fetchall()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that schema and rows match a DuckDB query, in any order and with float tolerance."""
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(query)
        expected_types = [DUCKDB_TO_SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert result.dtypes == list(zip(expected.columns, expected_types))
        sort_columns = sorted(result.dtypes, key=lambda column: column[1] == "double")
        order_by = ", ".join(f'"{name}"' for name, _ in sort_columns)
        expected_rows = expected.order(order_by).fetchall()
        actual_rows = conn.from_arrow(result.toArrow()).order(order_by).fetchall()
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows should be {len(expected_rows)}"


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row, as a tuple of the given columns (all by default)."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def inject_task_failure(df: DataFrame, condition: Column) -> DataFrame:
    """Pass rows through unchanged, failing any task that reads a row matching ``condition``."""
    return df.filter(
        F.when(condition, F.raise_error("made-up failure")).otherwise(True)
    )


def physical_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return physical_plan(df)


def local_path(uri: str) -> Path:
    return Path(unquote(uri.removeprefix("file:")))


def file_mtimes(uri: str, pattern: str = "*.parquet") -> dict[str, int]:
    """Map the relative path of each matching file under a directory to its modification time."""
    root = local_path(uri)
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in root.rglob(pattern)
    }


def corrupt_files(uri: str, pattern: str) -> None:
    """Simulate corruption by zeroing out matching files, so any job that reads them fails."""
    files = list(local_path(uri).glob(pattern))
    assert files
    for file in files:
        file.write_bytes(bytes(file.stat().st_size))


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
