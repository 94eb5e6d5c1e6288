"""Shared test helpers for data paths, row comparison, file inspection and fault injection."""

import io
import math
import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from geostrata.queries.inputs import TABLES
from geostrata.queries.statements import with_shared_views


def data_dir(scale: str) -> str:
    """Return the sample dataset directory for a scale factor, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(input_dir: str):
    """Open an in-memory DuckDB connection with a view for each table in ``input_dir``."""
    # Import locally: Spark's callback threads keep this module alive at exit, which DuckDB would
    # report as a leak.
    import duckdb

    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'")
    return connection


def run_reference_sql(input_dir: str, sql: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. Shared views such as ``events`` are available."""
    with connect_duckdb(input_dir) as connection:
        return connection.sql(with_shared_views(sql)).fetchall()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and allowing for float error."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_equal, got, wanted)), f"{got} != {wanted}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [f"{value:.9g}" for value in row if isinstance(value, float)]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_equal(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return type(got) is type(wanted) and got == wanted


def list_data_files(table_dir: str) -> set[str]:
    """Return a table's data file paths relative to ``table_dir``. Spark never reuses a file name."""
    paths = (path.relative_to(table_dir) for path in Path(table_dir).rglob("*.parquet"))
    return {str(path) for path in paths if not str(path).startswith(("_", "."))}


def read_rows_on_disk(root_dir: str) -> list[dict]:
    """Read all Parquet files under ``root_dir``, including hidden ones, without partition columns."""
    paths = Path(root_dir).rglob("*.parquet")
    return [row for path in paths for row in pq.ParquetFile(path).read().to_pylist()]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def fail_first_calls(
    monkeypatch, target: Any, name: str, times: int = 1, when=lambda *args: True
) -> list:
    """Patch a function to raise ``OSError`` on the first ``times`` calls that match ``when``.

    Return a list that records the positional arguments of each failed call as it happens.
    """
    original, failures = getattr(target, name), []

    def inject_failure(*args, **kwargs):
        if len(failures) < times and when(*args):
            failures.append(args)
            raise OSError("stopped on purpose")
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, inject_failure)
    return failures


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the session's cumulative shuffle write size in bytes."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    executors = context.statusStore().executorList(True)
    return sum(executors.apply(i).totalShuffleWrite() for i in range(executors.size()))
