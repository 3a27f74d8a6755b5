"""Data profiling for the stored tables: value distributions and completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardtally.operators import profiling
from wardtally.sources.tables import read_table, read_tables

PREVIEW_ROWS = 5
FREQUENT_COUNT = 10
STUDY_TABLES = ("patients", "diagnoses_icd", "d_icd_diagnoses")

DOMINANT_SHARE = 0.01
# Columns of large tables that are prone to placeholders, default values and hot keys.
WATCHED_COLUMNS = {
    "labevents": ["subject_id", "itemid", "order_provider_id", "valuenum"],
    "diagnoses_icd": ["subject_id", "icd_code"],
}


def table_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each table's shape, missing values and text size, largest table first."""
    return profiling.table_shapes(read_tables(spark, data_dir))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each column's type and non-null and null counts, in one pass without a shuffle."""
    return profiling.column_info(read_tables(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of each column: type, null count, distinct count and range."""
    return profiling.column_profiles(read_tables(spark, data_dir))


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise which columns are null together, in a form that scales to any table size."""
    return profiling.missing_patterns(read_tables(spark, data_dir))


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent values of each string column."""
    return profiling.most_frequent_texts(read_tables(spark, data_dir), FREQUENT_COUNT)


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deterministic five-row previews of patients, diagnoses and the ICD dictionary."""
    return profiling.first_rows(
        read_tables(spark, data_dir, *STUDY_TABLES), PREVIEW_ROWS
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count, as a cheaper alternative to the exact profile."""
    return profiling.estimated_distinct(read_tables(spark, data_dir))


def approx_dominant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, such as placeholders and hot keys, using a 1% frequency threshold."""
    tables = {
        name: read_table(spark, data_dir, name).select(*columns)
        for name, columns in WATCHED_COLUMNS.items()
    }
    return profiling.dominant_values(tables, DOMINANT_SHARE).withColumnRenamed(
        "n", "approx_count"
    )
