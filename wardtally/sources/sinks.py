"""Output writers. Each overwrites any output of the same name from a previous run."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardtally.operators.frames import create_local_df
from wardtally.sources.filesystem import Location, escape_glob
from wardtally.sources.tables import read_parquet
from wardtally.workspace import run_concurrently


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as a Parquet table and read it back."""
    df.write.parquet(path, mode="overwrite")
    return read_parquet(df.sparkSession, path, df.schema)


def write_tables(
    spark: SparkSession,
    output_dir: str,
    builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, each to ``<output_dir>/<name>``."""

    def make_write_task(name: str) -> Callable[[], DataFrame]:
        return lambda: write_table(builders[name](), f"{output_dir}/{name}")

    return dict(zip(builders, run_concurrently(spark, map(make_write_task, builders))))


def write_text(df: DataFrame, path: str) -> DataFrame:
    """Write a single-column DataFrame as a directory of text files and read it back."""
    df.write.mode("overwrite").text(path, lineSep="\n")
    return df.sparkSession.read.text(escape_glob(path), lineSep="\n").toDF(*df.columns)


def write_note(spark: SparkSession, text: str, path: str) -> DataFrame:
    """Write short, newline-terminated text to a single file and read it back as numbered lines."""
    Location(spark, path).write_text(text)
    text_df = spark.read.text(escape_glob(path), wholetext=True)
    lines_df = text_df.select(
        F.posexplode(F.regexp_extract_all("value", F.lit("([^\n]*)\n")))
    )
    return lines_df.selectExpr("pos + 1 AS line_no", "col AS line")


def write_csv(df: DataFrame, path: str) -> None:
    """Write standard CSV with a header, preserving whitespace, commas, quotes and line breaks."""
    df.write.options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(path, mode="overwrite")


class BatchedTable:
    """An append-only table partitioned by batch ID.

    Rewriting a batch overwrites its partition, so a replay after a restart adds no duplicates.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and read it back."""
        path = f"{self._path}/batch={batch_id}"
        df.select(*self._schema.names).write.parquet(path, mode="overwrite")
        return read_parquet(self._spark, path, self._schema)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those with a batch ID less than ``before``."""
        if before == 0 or not Location(self._spark, self._path).exists():
            return create_local_df(self._spark, [], self._schema)
        read_schema = StructType(list(self._schema)).add("batch", "long")
        df = read_parquet(self._spark, self._path, read_schema)
        return (df if before is None else df.where(df["batch"] < before)).drop("batch")


class PartitionedLog:
    """An append-only table that supports reading selected partitions without listing the others.

    Data is partitioned by the integer expression ``partition_expr``, then by batch ID. Rewriting a
    batch overwrites it, so a replay after a restart adds no duplicates.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_expr: Column
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._partition = partition_expr.alias("part")

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values for the rows in ``df``."""
        return {row.part for row in df.select(self._partition).distinct().collect()}

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch. ``df`` is evaluated twice."""
        parts = self.partitions_of(df)
        # An interrupted attempt may have written different rows. Use its manifest to clear them.
        manifest = Location(self._spark, f"{self._path}/_batches/{batch_id}.json")
        previous_parts = (
            json.loads(manifest.read_text() or "[]") if manifest.exists() else []
        )
        for part in set(previous_parts) - parts:
            write_table(self._no_rows(), f"{self._path}/part={part}/batch={batch_id}")
        manifest.write_text(json.dumps(sorted(parts)))

        out_df = df.select(
            *self._schema.names, self._partition, F.lit(batch_id).alias("batch")
        )
        writer = out_df.hint("rebalance", "part").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._path, mode="overwrite", partitionBy=["part", "batch"])

    def read(self, parts: Collection[int], before: int) -> DataFrame:
        """Read the rows in the given partitions with a batch ID less than ``before``."""
        part_dirs = (f"{self._path}/part={part}" for part in parts)
        paths = [
            escape_glob(path)
            for path in part_dirs
            if Location(self._spark, path).exists()
        ]
        if not paths or not before:
            return self._no_rows()
        read_schema = StructType(list(self._schema)).add("batch", "long")
        df = (
            self._spark.read.schema(read_schema)
            .option("basePath", self._path)
            .parquet(*paths)
        )
        return df.where(df["batch"] < before).select(*self._schema.names)

    def _no_rows(self) -> DataFrame:
        return create_local_df(self._spark, [], self._schema)
