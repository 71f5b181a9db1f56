"""Test helpers for building small inputs and comparing results."""

import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deckloom.plans.sql import build_statement
from deckloom.sources.inputs import SCHEMAS


def arrow_table(table, rows):
    """Build an Arrow table with an input table's schema from dicts or tuples of leading column values."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_inputs(folder, **tables):
    """Write the input tables to `folder`. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            arrow_table(table, tables.get(table, [])), f"{folder}/{table}.parquet"
        )
    return str(folder)


def input_rows(input_dir, table):
    return pq.read_table(f"{input_dir}/{table}.parquet").to_pylist()


def run_duckdb(input_dir, sql, **overrides):
    """Run SQL in DuckDB against the input tables. Arrow tables in `overrides` add to or replace them."""
    with duckdb.connect() as connection:
        for table in SCHEMAS | overrides:
            connection.register(
                table,
                overrides.get(table, pq.read_table(f"{input_dir}/{table}.parquet")),
            )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def run_statement(input_dir, name, **overrides):
    """Run one of the library's SQL statements in DuckDB and return its rows."""
    return run_duckdb(input_dir, build_statement(name), **overrides)


def rows_of(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def select_columns(rows, *columns):
    return [{column: row[column] for column in columns} for row in rows]


def assert_same_rows(actual, expected):
    """Assert equal column names, column order and values, ignoring row order and rounding floats to nine decimals."""
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, rows_of(x) if isinstance(x, DataFrame) else x))
        for x in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (
        unexpected or missing
    ), f"unexpected: {unexpected[:3]}\nmissing: {missing[:3]}"


def stored_files(store, table):
    """Return the Parquet files in the current version of a table."""
    paths = map(Path, store.folders(table))
    return {
        file
        for path in paths
        for file in (path.glob("part-*") if path.is_dir() else [path])
    }


def stored_rows(store, table):
    """Read a table's rows directly from its Parquet files, as an external reader would."""
    return [
        row
        for file in stored_files(store, table)
        for row in pq.read_table(file).to_pylist()
    ]


def published_lines(store, name):
    """Return the non-empty lines of a published text output, in file order."""
    files = sorted(Path(store.folder(name)).glob("part-*"))
    return [
        line
        for file in files
        for line in file.read_text(encoding="utf-8").split("\n")
        if line
    ]


def published_json(store, name):
    return [json.loads(line) for line in published_lines(store, name)]


def final_plan(df):
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def day(offset):
    return datetime.fromordinal(datetime(2024, 1, 1).toordinal() + offset)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple((name, _normalize_value(item)) for name, item in value.items())
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return round(value, 9) if isinstance(value, float) else value
