"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

import io
import itertools
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally import settings
from wardtally.operators.frames import create_local_df
from wardtally.sources.schemas import LINES_SCHEMA, STORED_TABLES
from wardtally.statements import load_statement

LINE_TABLES = ("patient_lines", "diagnosis_lines", "lookup_lines", "folder_lines")
SCHEMAS = {**dict.fromkeys(LINE_TABLES, LINES_SCHEMA), **STORED_TABLES}

# Exercise large-data code paths on small inputs: disable broadcasts, lower the hot-key threshold.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    settings.BROADCAST_BYTES: "0",
    settings.HOT_GROUP_ROWS: "20",
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


class Stop(Exception):
    """Simulates an application crash."""


def inject_failure_once(
    monkeypatch: pytest.MonkeyPatch,
    target: object,
    name: str,
    call: int = 1,
    after: bool = False,
) -> None:
    """Patch a function to raise :class:`Stop` on call number ``call``, running it first if ``after``."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def fail_once(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stop

    monkeypatch.setattr(target, name, fail_once)


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with multiple partitions, regardless of the core count."""
    return create_local_df(spark, rows, schema).repartition(8)


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    input_df = create_local_df(
        spark, enumerate(values), f"place int, value {data_type}"
    )
    results = input_df.select(
        "place", function(F.col("value")).alias("result")
    ).toArrow()
    return results.sort_by("place")["result"].to_pylist()


def create_arrow_table(name: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Create an Arrow table from tuples or mappings, filling omitted columns with nulls."""
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def add_parquet_file(data_dir: Path, name: str, rows: Iterable) -> None:
    """Add one Parquet file to the named table in a data directory."""
    table = create_arrow_table(name, rows)
    (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(table, data_dir / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet")


def create_data_dir(data_dir: Path, **tables: Iterable) -> str:
    """Write the given tables in up to three files each, and create all other tables empty."""
    for name in SCHEMAS:
        rows = list(tables.get(name, []))
        for offset in range(min(3, len(rows)) or 1):
            add_parquet_file(data_dir, name, rows[offset::3])
    return str(data_dir)


def to_line_rows(files: Mapping[str, Sequence[str]]) -> list[tuple[str, int, str]]:
    """Convert a mapping of file names to lines into ``(file_name, line_no, line)`` rows."""
    return [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]


def write_files(directory: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write text files from a mapping of file names to lines."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(directory)


def read_output_lines(path: Path) -> list[str]:
    """Return the sorted lines of a text output, which must have a ``_SUCCESS`` marker."""
    assert (path / "_SUCCESS").exists()
    return sorted(
        line for part in path.glob("part-*") for line in part.read_text().splitlines()
    )


def run_duckdb_sql(
    data_dir: str, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a SQL statement in DuckDB and return its ``(column, Spark type)`` pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(data_type), str(data_type))
            for data_type in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return sorted(zip(*columns), key=_sort_key)


def assert_rows_equal(df: DataFrame, expected_rows: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing doubles with a 1e-9 tolerance."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected_rows), key=_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} is not {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the schema and rows match the DuckDB result of the named SQL statement."""
    expected_dtypes, expected_rows = run_duckdb_sql(data_dir, load_statement(name))
    assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
    assert_rows_equal(df, expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of a DataFrame's rows in its largest partition."""
    sizes = [
        size
        for _, size in collect_sorted_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, (int, float)):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so floating-point rounding cannot change the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.8g}") for value in row if isinstance(value, float)
    ]
