"""Small helpers for assembling DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    union_df, *remaining_dfs = dfs
    for df in remaining_dfs:
        union_df = union_df.unionByName(df, allowMissingColumns=True)
    return union_df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame that has size statistics and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a DataFrame to ``spark`` so downstream operations use that session's configuration."""
    return create_local_df(spark, [], df.schema).union(df)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. For a plain scan this is the total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression with its keyword name, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def with_column_no_pushdown(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream filters on it.

    Predicate pushdown inlines a projected expression into the filter, which repeats work such as
    parsing for every reference. Wrapping the expression in a single-element generator blocks this.
    Filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, F.explode(F.array(expression)))
