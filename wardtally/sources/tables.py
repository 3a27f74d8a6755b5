"""Batch and streaming readers for the typed tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardtally.sources.csv_tables import read_csv
from wardtally.sources.filesystem import Location, escape_glob
from wardtally.sources.schemas import LINES_SCHEMA, STORED_TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, ``<name>.csv`` or ``<name>.csv.gz`` with the declared schema.

    Each may be a single file or a directory of files.
    """
    schema = STORED_TABLES[name]
    for suffix in ("parquet", "csv", "csv.gz"):
        path = f"{data_dir}/{name}.{suffix}"
        if not Location(spark, path).exists():
            continue
        if suffix == "parquet":
            return read_parquet(spark, path, schema)
        return read_csv(spark, path, schema)
    raise FileNotFoundError(
        f"{data_dir} holds no {name}.parquet, {name}.csv or {name}.csv.gz"
    )


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read the given tables (all stored tables by default) into a dict keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in names or STORED_TABLES}


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read exactly the columns in ``schema``, avoiding a schema inference job."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    df = spark.read.schema(schema).parquet(escape_glob(path))
    extra_partition_columns = [name for name in df.columns if name not in schema.names]
    return df.drop(*extra_partition_columns) if extra_partition_columns else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<name>.parquet``, a typed table or a table of raw lines, as a file stream."""
    reader = spark.readStream.schema(STORED_TABLES.get(name, LINES_SCHEMA))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a directory, whereas a glob can also match a single file.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")
