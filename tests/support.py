"""Test helpers for building small source tables and comparing results."""

import os
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from math import isclose, isnan
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rackledger.sources.schemas import ALL_SCHEMAS

START = datetime(2024, 1, 1)
_SQL_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def at(**offset):
    """Return the timestamp at the given offset from 2024-01-01."""
    return START + timedelta(**offset)


def make_arrow_table(table, rows):
    """Build an Arrow table from dicts. Omitted columns get a default if required and are null otherwise."""
    records = []
    for row_number, row in enumerate(rows, start=1):
        assert set(row) <= set(ALL_SCHEMAS[table].names)
        default_ids = {
            "record_id": row_number,
            "reading_id": row_number,
            "sys_id": f"id{row_number:04}",
        }
        records.append(
            {**default_ids, "exported_at": START, "received_at": START, **row}
        )
    return pa.Table.from_pylist(records, to_arrow_schema(ALL_SCHEMAS[table]))


def source_table(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), ALL_SCHEMAS[table])


def estate(spark, **tables):
    """Build an in-memory source containing only the given tables."""
    return {table: source_table(spark, table, rows) for table, rows in tables.items()}


def write_source_tables(folder, **tables):
    """Write every source table to `folder` as Parquet. Tables not provided are written empty."""
    for table in ALL_SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            folder / f"{table}.parquet",
            row_group_size=100,
        )
    return str(folder)


def frame(spark, schema, rows):
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        ),
        schema,
    )


def assert_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected tuples, in any order."""
    assert Counter(map(tuple, df.collect())) == Counter(expected)


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session configuration."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def stopped_at(owner, name):
    """Patch a function to raise an error, and assert that the block fails with it."""
    with patch.object(owner, name, side_effect=RuntimeError("stopped")), pytest.raises(
        RuntimeError, match="stopped"
    ):
        yield


@contextmanager
def stopped_after(owner, name):
    """Patch a method to raise after it completes, and assert that the block's streaming query fails."""
    original_method = getattr(owner, name)

    def call_then_raise(*args):
        original_method(*args)
        raise RuntimeError("stopped")

    expect_stream_failure = pytest.raises(
        StreamingQueryException, match="RuntimeError: stopped"
    )
    with patch.object(owner, name, call_then_raise), expect_stream_failure:
        yield


def get_physical_plan(df):
    """Return the physical plan as a string, since capturing the output of `explain` is not thread-safe."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(sql, folder):
    """Run a DuckDB query against the Parquet tables in `folder`."""
    connection = duckdb.connect()
    for table in ALL_SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    return connection.execute(sql)


def assert_matches_sql(df, sql, folder):
    """Assert that the DataFrame matches the query's columns, types and rows, comparing doubles with a tolerance."""
    cursor = run_sql(sql, folder)
    dtypes = [
        (name, _SQL_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in cursor.description
    ]
    assert df.dtypes == dtypes
    expected = sorted(cursor.fetchall(), key=_sort_key)
    actual = sorted(
        zip(*[column.to_pylist() for column in df.toArrow().columns]), key=_sort_key
    )
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row):
    doubles = [
        (isnan(value), 0 if isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return (
        repr(["double" if isinstance(value, float) else value for value in row]),
        doubles,
    )


def _is_close(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            isnan(found) and isnan(wanted)
        )
    return found == wanted
