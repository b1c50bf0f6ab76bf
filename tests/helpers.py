"""Helpers for building small test inputs and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wryscope.sources.tables import SCHEMAS


def make_arrow_table(rows, schema):
    """Build an Arrow table from row tuples and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    """Build a small DataFrame. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS.get(schema, schema)))


def collect_sorted_tuples(df, *columns):
    """Collect the rows of a DataFrame as a sorted list of tuples."""
    return sorted(
        map(tuple, df.select(*(columns or df.columns)).collect()), key=_sort_key
    )


def read_report(workspace, name):
    """Read a report's latest CSV file with pandas, as an external consumer would."""
    return pd.read_csv(max(Path(workspace.csv(name).location).glob("*/*.csv")))


def run_sql(folder, sql):
    """Run DuckDB SQL over the Parquet tables in ``folder`` and return the cursor."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection.execute(sql)


def assert_matches_sql(actual_df, folder, sql):
    expected = run_sql(folder, sql)
    assert actual_df.columns == [column[0] for column in expected.description]
    assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order. Floats may differ by one unit in the ninth decimal place."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert _values_close(left, right), f"{tuple(left)} != {tuple(right)}"


def _sort_key(row):
    exact_keys = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float | list)
    ]
    return exact_keys, [value for value in row if isinstance(value, float)]


def _values_close(left, right):
    if isinstance(left, list | tuple):
        return len(left) == len(right) and all(map(_values_close, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1.1e-9)
    return left == right


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    """Temporarily override Spark config values, restoring them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
