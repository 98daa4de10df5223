"""Helpers for converting and comparing small tables across Python, Parquet, Spark and DuckDB."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from snapmart.tables import (
    EDITORS,
    INTAKES,
    LANDED_DETAILS,
    LANDED_PAGES,
    LANDED_UNITS,
    LOGS,
    MARKUP,
)

INPUT_TABLES = (
    LANDED_PAGES,
    LANDED_UNITS,
    LANDED_DETAILS,
    *LOGS,
    EDITORS,
    MARKUP,
    INTAKES,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(path, table, records):
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in table.columns.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(table.columns, row, strict=True)) for row in records], schema
        ),
        path,
    )


def write_tables(folder, **records_by_table):
    """Write all input tables to a folder. Tables that are not provided are written empty."""
    for table in INPUT_TABLES:
        write_table(
            folder / f"{table.name}.parquet",
            table,
            records_by_table.pop(table.name, []),
        )
    assert not records_by_table
    return str(folder)


def read_stored_rows(folder, table):
    return _to_tuples(
        pq.read_table(f"{folder}/{table.name}.parquet", columns=list(table.columns))
    )


def create_df(spark, table, records):
    return spark.createDataFrame(records, table.schema)


def _to_tuples(arrow_table):
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def rows(df, *columns):
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def _mask_floats(row):
    return tuple(float if isinstance(value, float) else value for value in row)


def _extract_floats(records):
    ordered = sorted(
        (repr(_mask_floats(row)), [value for value in row if isinstance(value, float)])
        for row in records
    )
    return [value for _, values in ordered for value in values]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, counting duplicates and comparing floats with a small tolerance."""
    actual_counts = Counter(map(_mask_floats, actual))
    expected_counts = Counter(map(_mask_floats, expected))
    assert (
        actual_counts == expected_counts
    ), f"unexpected {list(actual_counts - expected_counts)[:3]}, missing {list(expected_counts - actual_counts)[:3]}"
    assert _extract_floats(actual) == pytest.approx(
        _extract_floats(expected), rel=1e-12
    )


def run_sql(statement, folder):
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(statement, folder):
    return _to_tuples(run_sql(statement, folder))


def assert_matches_sql(df, statement, folder, may_be_empty=False):
    actual = df.toArrow()
    expected = run_sql(statement, folder)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
    assert (
        may_be_empty or expected.num_rows
    ), "the tables give this statement nothing to return"


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
