"""Test helpers for building small datasets, inspecting query plans and comparing results."""

import math
from collections.abc import Iterable, Iterator
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from caretrail.crosscheck import SHARED_DEFINITIONS_PATH, build_crosscheck_sql
from caretrail.sources.schema import TABLES

TINY_TASK_ROWS = 3


class SimulatedCrash(Exception):
    """Raised to simulate a crash or killed process at a specific point."""


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the table's declared schema. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table].schema)), temp_path
    )
    temp_path.rename(path)


def write_tables(data_dir: Path, **tables: list[dict]) -> Path:
    """Write a complete dataset. Omitted tables are written empty."""
    for name in TABLES:
        write_rows(
            data_dir / f"{name}.parquet" / "first.parquet", name, tables.get(name, [])
        )
    return data_dir


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    return [tuple(row) for row in df.select(*columns or "*").collect()]


def iter_shuffles(df: DataFrame) -> Iterator:
    """Yield shuffle exchanges from the physical plan (the final plan if `df` was collected)."""
    return _iter_plan_nodes(df, "Exchange")


def get_broadcast_row_counts(df: DataFrame) -> list[int]:
    """Execute the query and return the row count of each broadcast table."""
    df._jdf.queryExecution().toRdd().count()
    nodes = _iter_plan_nodes(df, "BroadcastExchange")
    return [node.metrics().apply("numOutputRows").value() for node in nodes]


def get_projected_columns(df: DataFrame) -> list[str]:
    """Return the column expressions of every Project node in the physical plan as strings."""
    projections = (node.projectList() for node in _iter_plan_nodes(df, "Project"))
    return [
        columns.apply(i).toString()
        for columns in projections
        for i in range(columns.size())
    ]


def _iter_plan_nodes(df: DataFrame, node_name: str) -> Iterator:
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.getClass().getSimpleName() == "InMemoryTableScanExec":
            stack.append(node.relation().cachedPlan())
        elif node.nodeName() == node_name:
            yield node
        stack += [node.children().apply(i) for i in range(node.children().size())]


def count_shuffled_rows(executed_df: DataFrame) -> int:
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in iter_shuffles(executed_df)
    )


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        path = data_dir / f"{name}.parquet"
        connection.read_parquet(str(path / "*" if path.is_dir() else path)).create_view(
            name
        )
    return connection


def query_duckdb(data_dir: Path, query: str) -> pa.Table:
    """Run a DuckDB query with the shared SQL definitions in scope."""
    shared_sql = SHARED_DEFINITIONS_PATH.read_text(encoding="utf-8")
    return (
        connect_duckdb(data_dir)
        .sql(f"{shared_sql} SELECT * FROM ({query})")
        .to_arrow_table()
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Compare rows as multisets, with a tolerance for floating-point sums."""
    actual, expected = (sorted(rows, key=_sort_key) for rows in (actual, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row)
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        )
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, job: str, data_dir: Path) -> None:
    """Assert that column names, types and rows match the job's cross-check query."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(build_crosscheck_sql(job)).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(arrow_to_tuples(actual), arrow_to_tuples(expected))


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*table.to_pydict().values()))


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
