"""Helpers for comparing results with expected rows and reference SQL queries."""

import math

import duckdb
import pyarrow.parquet as pq

from stormledger.sources.inputs import INPUT_SCHEMAS


def query_duckdb(data_dir, sql):
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def read_input_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def to_sorted_tuples(df, *columns):
    """Collect ``columns`` (all by default) as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result, data_dir, sql):
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query."""
    actual = result.toArrow()
    expected = query_duckdb(data_dir, sql)
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"got columns {schemas[0]}, expected {schemas[1]}"
    assert_same_rows(
        *((row.values() for row in table.to_pylist()) for table in (actual, expected))
    )
