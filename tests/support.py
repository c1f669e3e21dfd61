"""Shared test helpers."""

import io
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wayfare.queries.catalog import load_expected_sql
from wayfare.sources.schemas import SCHEMAS
from wayfare.sources.table import Table


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in an in-process DuckDB with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "**" / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def write_table(path: Path, name: str, rows: Iterable[dict]) -> None:
    """Write rows to one Parquet file with an input table's schema; missing fields are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write input tables to a directory and return its path."""
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


@contextmanager
def running_ahead(request: pytest.FixtureRequest, run: Callable) -> Iterator[Callable]:
    """Submit ``run(**params)`` for every selected test that uses the requesting fixture.

    On small data, single-threaded planning dominates query time, so several queries run
    concurrently. Each test gets its result by calling the yielded function with its parameters.
    """
    test_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    futures = {
        frozenset(params.items()): pool.submit(run, **params) for params in test_params
    }
    try:
        yield lambda **params: futures[frozenset(params.items())].result()
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def stop_before(name: str) -> Iterator[None]:
    """Interrupt the enclosed job just before it publishes the named table."""
    original_publish = Table.publish

    def publish_or_interrupt(table, *args, **kwargs):
        if table.path.endswith(f"/{name}"):
            raise InterruptedError(name)
        original_publish(table, *args, **kwargs)

    with patch.object(Table, "publish", publish_or_interrupt), pytest.raises(
        InterruptedError
    ):
        yield


def evaluate(
    spark: SparkSession, function: Callable, values: Sequence, schema: str
) -> list:
    """Apply a column function to each value or argument tuple and return the results."""
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    df = create_df(spark, rows, schema)
    return [
        result for (result,) in df.select(function(*map(col, df.columns))).collect()
    ]


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a JVM-backed DataFrame from tuples, so using it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan; after an action, this is the final adaptive plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples in a deterministic order."""
    rows = df.select(*columns or df.columns).collect()
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, row.values(), expected_row.values())
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, name: str, data_dir: str) -> int:
    """Assert that ``df`` matches the result of the named SQL query and return the row count."""
    expected = run_sql(load_expected_sql(name), data_dir)
    assert_same_rows(df.toArrow(), expected)
    return expected.num_rows


def _values_equal(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return (
            math.isclose(value, other, rel_tol=1e-12)
            or math.isnan(value)
            and math.isnan(other)
        )
    return value == other


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return True, [_sort_key(item) for item in value]
    return value is not None, value
