"""Shared test helpers."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from residuum.definitions import get_sql_definition
from residuum.plans.tables import SCHEMAS
from residuum.sources.scratch import literal_table

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with multiple partitions so that Spark treats it like a real table."""
    return literal_table(spark, rows, schema).repartition(3)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain`` in formatted mode."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def find_unscalable_operators(plan: str) -> list[str]:
    """Find Cartesian or nested loop joins, unbounded aggregates, unpartitioned windows and row-wise UDFs."""
    operators = r"Cartesian|NestedLoop|BatchEvalPython|collect_list|percentile\("
    unpartitioned_window = (
        r"windowspecdefinition\((?:specifiedwindowframe|[^,]* (?:ASC|DESC) )"
    )
    return re.findall(f"{operators}|{unpartitioned_window}", plan)


@contextmanager
def recorded_plans(
    wanted: Callable[[DataFrame], object] = bool,
) -> Iterator[list[tuple]]:
    """Record ``(label, plan)`` for DataFrame actions and writes where ``wanted`` returns a truthy label."""
    plans = []

    def wrap_action(action: Callable, get_df: Callable) -> Callable:
        def record_and_run(instance, *args, **kwargs):
            if label := wanted(get_df(instance)):
                plans.append((label, get_physical_plan(get_df(instance))))
            return action(instance, *args, **kwargs)

        return record_and_run

    df_actions = ("collect", "toArrow", "count", "isEmpty")
    actions = [(ClassicDataFrame, name, lambda df: df) for name in df_actions]
    actions += [
        (DataFrameWriter, name, lambda writer: writer._df)
        for name in ("save", "parquet")
    ]
    with pytest.MonkeyPatch.context() as patch:
        for cls, name, get_df in actions:
            patch.setattr(cls, name, wrap_action(getattr(cls, name), get_df))
        yield plans


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against views of the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def run_reference_query(data_dir: str, name: str) -> pd.DataFrame:
    """Run the named SQL definition and return its rows as input for a brute-force computation."""
    return run_sql(data_dir, get_sql_definition(name)).to_pandas()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first so that rounding errors cannot change the order."""
    exact_values = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, comparing doubles with a relative tolerance."""
    actual_rows = sorted(collect_rows(actual), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for x, y in zip(actual_row, expected_row, strict=True):
            use_tolerance = isinstance(x, float) and y is not None
            is_equal = (
                math.isclose(x, y, rel_tol=tolerance, abs_tol=1e-12)
                if use_tolerance
                else x == y
            )
            assert (
                is_equal
            ), f"{x!r} instead of {y!r}:\n{actual_row}\n{tuple(expected_row)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, collect_rows(expected), tolerance=1e-8)


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration inside a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
