"""Helpers for building small test tables and comparing results."""

import math
import re
import unicodedata
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from padron.folders import Folder
from padron.sinks.tables import load
from padron.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "long": pa.int64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using the named census table's schema. Missing fields are null."""
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields]),
    )


def write_tables(folder, **tables):
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return folder


def read_rows(folder, table_name):
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def lines(source, columns, *rows):
    """Build consecutively numbered rows for one source from tuples matching the space-separated ``columns``."""
    return [
        {"source": source, "row_pos": pos, **dict(zip(columns.split(), row))}
        for pos, row in enumerate(rows)
    ]


def make_df(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def run_sql(folder, query):
    """Run a DuckDB query against the tables in ``folder`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (path := Path(folder) / f"{name}.parquet").exists():
                connection.register(name, pq.read_table(path))
        result = connection.sql(query)
        # Drop the time zone to match Spark, which returns timestamps as naive local datetimes.
        column_types = zip(result.columns, map(str, result.types))
        result = result.project(
            ", ".join(
                f'"{name}"::{dtype.split(" WITH ")[0]} AS "{name}"'
                for name, dtype in column_types
            )
        )
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_dicts(result):
    return (
        result
        if isinstance(result, list)
        else [row.asDict() for row in result.collect()]
    )


def _sort_key(value):
    if isinstance(value, list):
        return 1, [_sort_key(item) for item in value]
    return (
        (0, 0)
        if value is None
        else (1, float(f"{value:.7g}") if isinstance(value, float) else value)
    )


def _values_equal(left, right, tolerance):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _values_equal(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance / 1000)
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two results match within a floating-point tolerance. Column order matters; row order does not."""
    actual, expected = (
        sorted(collect_dicts(rows), key=lambda row: _sort_key(list(row.values())))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} != {list(expected_row)}"
        assert _values_equal(
            list(actual_row.values()), list(expected_row.values()), tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)}"


def normalize_text(text):
    unaccented = "".join(
        char
        for char in unicodedata.normalize("NFD", text)
        if unicodedata.category(char)[0] != "M"
    )
    return re.sub(r"[^\S\x1c-\x1f]+", " ", unaccented.lower()).strip(" ")


def is_one_edit_apart(left, right):
    if len(left) > len(right):
        left, right = right, left
    if left == right or len(right) - len(left) > 1:
        return False
    prefix_length = next(
        (index for index, pair in enumerate(zip(left, right)) if pair[0] != pair[1]),
        len(left),
    )
    return (
        left[prefix_length + (len(left) == len(right)) :] == right[prefix_length + 1 :]
    )


def reference_connected_components(edges):
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for left, right in edges:
        smaller, larger = sorted(
            (
                components.setdefault(left, {left}),
                components.setdefault(right, {right}),
            ),
            key=len,
        )
        larger |= smaller
        components.update(dict.fromkeys(smaller, larger))
    return components


def read_stored_rows(spark, folder, table_name):
    """Read a table from a job's output folder and return the rows as dicts."""
    return collect_dicts(load(spark, Folder.at(spark, folder), table_name))
