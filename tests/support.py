"""Helpers for writing small test datasets and comparing results."""

import math
import os
import re
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from rostermill.core.spec import TableSpec
from rostermill.hr.schema import ALL_TABLES
from rostermill.sources.store import Store

# Reference date the SQL queries use to calculate tenure.
AS_OF = date(2025, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_UNPARTITIONED_WINDOW_PATTERN = (
    r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) NULLS)"
)
_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def sample_folder(name: str) -> str:
    """Return the path of the named sample dataset under TEST_DATA_DIR."""
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(root, name))


def write_file(path: Path, spec: TableSpec, rows: Iterable[Sequence]) -> None:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in spec.columns.items()]
    )
    records = [dict(zip(spec.columns, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    # Spark ignores hidden files, so a running stream never reads a partially written file.
    hidden_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(records, schema), hidden_path)
    hidden_path.rename(path)


def write_data(
    data_dir: Path, **tables: Iterable[Sequence] | dict[str, Iterable[Sequence]]
) -> str:
    """Write HR tables from rows or {file name: rows} dicts; omitted tables are written empty."""
    for spec in ALL_TABLES:
        content = tables.pop(spec.name, [])
        for name, rows in (
            content if isinstance(content, dict) else {"": content}
        ).items():
            write_file(data_dir / f"{spec.name}.parquet" / name, spec, rows)
    assert not tables, f"Unknown tables: {list(tables)}"
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each HR table in the data directory."""
    connection = duckdb.connect()
    for spec in ALL_TABLES:
        path = Path(data_dir, f"{spec.name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {spec.name} AS FROM read_parquet('{files}')")
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows in a deterministic order."""
    return _sort_rows(df.collect())


def assert_same_stores(spark: SparkSession, root: Path, expected_root: Path) -> None:
    """Assert that both stores contain the same tables and reports with the same rows."""

    def read_store(store_root: Path) -> dict[str, list[tuple]]:
        store = Store(spark, store_root)
        return {
            name: collect_sorted_rows(store.report(name).read())
            for name in store.names()
        }

    actual = read_store(root)
    expected = read_store(expected_root)
    assert (
        actual.keys() == expected.keys()
    ), f"found {sorted(actual)}, expected {sorted(expected)}"
    for name, rows in expected.items():
        assert_same_rows(actual[name], rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match as multisets, with a tolerance for floating-point summation order."""
    actual_rows = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else _sort_rows(actual)
    )
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of running the SQL in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        expected_dtypes = list(zip(result.columns, types))
        assert (
            df.dtypes == expected_dtypes
        ), f"found {df.dtypes}, expected {expected_dtypes}"
        try:
            assert_same_rows(df, result.fetchall())
        except AssertionError as error:
            error.add_note(f"on the tables in {data_dir}")
            raise


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(plans: Iterable[str]) -> None:
    """Assert that the physical plans contain no operators that scale poorly.

    Rejects Cartesian products, nested loop joins, Python UDFs, unpartitioned windows and
    single-partition shuffles whose input is not an aggregate or a limit.
    """
    for plan in plans:
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow", plan
        ), plan
        assert not re.search(_UNPARTITIONED_WINDOW_PATTERN, plan), plan
        exchange_inputs = re.findall(r"Exchange SinglePartition.*\n\W*(\w+)", plan)
        assert all(
            node.endswith(("Aggregate", "Limit")) for node in exchange_inputs
        ), plan


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def normalize_value(value: object) -> object:
        return round(value.timestamp() * 1e6) if isinstance(value, datetime) else value

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted((tuple(map(normalize_value, row)) for row in rows), key=sort_key)


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return found == wanted
