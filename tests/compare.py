"""Compare Spark results with DuckDB query results and with each other."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from linepulse.schemas import TABLE_SCHEMAS
from linepulse.statements import load_statement


def run_statement(data_dir, name: str) -> pa.Table:
    """Run the named library SQL statement in DuckDB against the tables in `data_dir`."""
    return run_sql(data_dir, load_statement(name))


def run_sql(data_dir, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return _cast_to_utc(connection.sql(sql).to_arrow_table())


def _cast_to_utc(table: pa.Table) -> pa.Table:
    fields = [
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    return _cast_to_utc(data.toArrow()) if isinstance(data, DataFrame) else data


def to_dicts(data: DataFrame | pa.Table) -> list[dict]:
    return _to_arrow_table(data).to_pylist()


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, optionally selecting only the given columns."""
    table = _to_arrow_table(data)
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sort_rows(zip(*values))


def sort_rows(rows) -> list[tuple]:
    def sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.6g}"))
        if isinstance(value, (list, dict)):
            return (1, repr(value))
        return (0, 0) if value is None else (1, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    actual = _to_arrow_table(actual)
    expected = _to_arrow_table(expected)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"{actual_field} is not {expected_field}"
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
