"""Detect data drift between each delivered file and earlier deliveries of the same kind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardtally.functions.csv_cells import csv_fields
from wardtally.functions.text import remove_prefix
from wardtally.operators.frames import alias_columns, union_all
from wardtally.operators.joins import lookup_join
from wardtally.plans.feeds import find_all_deliveries
from wardtally.plans.folder import (
    COLUMN,
    cell_kind,
    filled_cells,
    is_dataset,
    type_of_kinds,
)
from wardtally.sources.text_files import BYTE_ORDER_MARK
from wardtally.workspace import materialize


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column of each delivered CSV file with all earlier deliveries of its kind.

    Files with the same source and header share a ``kind`` and are ordered by file name. Each row
    reports a column's missing rate and inferred type alongside those of all earlier files combined,
    and how many of its distinct values are new. No pairwise file comparison is needed: each value
    is new in exactly one file, and the other metrics are running aggregates.
    """
    lines = union_all(
        files.where(is_dataset())
        .lines()
        .withColumn("file_name", F.concat(F.lit(f"{source}/"), "file_name"))
        for source, files in find_all_deliveries(spark, data_dir).items()
    )
    datasets = materialize(_summarise_datasets(lines))
    columns = datasets.selectExpr("*", "posexplode(header) AS (place, column_name)")
    columns = columns.withColumn("position", F.col("place") + 1).drop("header")
    columns = columns.join(_value_counts(lines, datasets), COLUMN, "left")
    columns = columns.fillna(0, ["filled", "distinct_values", "new_values"])

    # Each window partition has one row per file.
    history = Window.partitionBy("kind", "position").orderBy("dataset")
    history = history.rowsBetween(Window.unboundedPreceding, -1)
    row_count = F.col("rows")
    non_missing = F.col("filled")
    prior_rows = F.sum(row_count).over(history)
    prior_non_missing = F.sum(non_missing).over(history)
    metrics = alias_columns(
        missing_pct=_missing_pct(non_missing, row_count),
        earlier_missing_pct=_missing_pct(prior_non_missing, prior_rows),
        inferred_type=F.when(row_count > 0, type_of_kinds(F.col("kinds"))),
        earlier_type=F.when(
            prior_rows > 0, type_of_kinds(F.bit_or("kinds").over(history))
        ),
    )
    drift = columns.select(
        "source", *COLUMN, "column_name", *metrics, "distinct_values", "new_values"
    )
    return drift.withColumn("dataset", F.expr("substr(dataset, length(source) + 2)"))


def _summarise_datasets(lines: DataFrame) -> DataFrame:
    """Return the ``source``, ``kind`` and row count of each file that has a ``header``."""
    # Use the header as a grouping key; aggregating it here would force a sort of every line.
    header = F.when(F.col("is_header"), remove_prefix(F.col("line"), BYTE_ORDER_MARK))
    return (
        lines.groupBy(F.col("file_name").alias("dataset"), header.alias("header"))
        .agg(F.expr("count_if(NOT is_header AND line != '') AS rows"))
        .groupBy("dataset")
        .agg(csv_fields(F.max("header")).alias("header"), F.sum("rows").alias("rows"))
        .where("size(header) > 0")
        .withColumn("source", F.substring_index("dataset", "/", 1))
        .withColumn(
            "kind", F.unhex(F.sha2(F.to_json(F.struct("source", "header")), 256))
        )
    )


def _value_counts(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    values = (
        filled_cells(lines).groupBy(*COLUMN, "cell").agg(F.count("*").alias("cells"))
    )
    values = lookup_join(
        values, datasets.select("dataset", "kind"), ["dataset"], "inner"
    )
    # Each window partition has one row per file containing the value.
    first_dataset = F.min("dataset").over(
        Window.partitionBy("cell", "position", "kind")
    )
    return (
        values.withColumn("is_new", F.col("dataset") == first_dataset)
        .groupBy(*COLUMN)
        .agg(
            F.sum("cells").alias("filled"),
            F.bit_or(cell_kind(F.col("cell"))).alias("kinds"),
            F.count("*").alias("distinct_values"),
            F.count_if("is_new").alias("new_values"),
        )
    )


def _missing_pct(non_missing: Column, row_count: Column) -> Column:
    return F.try_divide((row_count - non_missing) * 100.0, row_count)
