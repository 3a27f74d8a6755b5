"""Parse numeric lab results and report on unparsed values, missing data and arrival delays.

Here and in the other lab modules, resent and corrected results are treated like any other row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardtally.functions.numbers import finite_number, percent
from wardtally.functions.text import digit_shape
from wardtally.functions.times import clock_seconds, month_start
from wardtally.operators import distribution
from wardtally.operators.frames import with_column_no_pushdown
from wardtally.operators.joins import lookup_join
from wardtally.sources.tables import read_table
from wardtally.workspace import materialize

OPTIONAL_COLUMNS = [
    "hadm_id",
    "order_provider_id",
    "storetime",
    "valuenum",
    "valueuom",
    "comments",
]
DELAY_QUANTILES = {"median_minutes": 0.5, "p99_minutes": 0.99, "max_minutes": 1.0}


def lab_value() -> Column:
    """Parse ``valuenum`` as a number; null for text, ranges, limits such as ``<0.5`` and NaN."""
    return finite_number(F.trim("valuenum"))


def filter_numeric_results(results: DataFrame) -> DataFrame:
    """Keep the numeric results, adding the parsed number as ``value``."""
    non_null = results.where("valuenum IS NOT NULL")
    return with_column_no_pushdown(non_null, "value", lab_value()).where(
        "value IS NOT NULL"
    )


def numeric_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the numeric results with their test labels, keeping results with no matching test."""
    lab_items = read_table(spark, data_dir, "d_labitems").select(
        "itemid", "label", "fluid"
    )
    results = filter_numeric_results(read_table(spark, data_dir, "labevents"))
    return lookup_join(results, lab_items, ["itemid"]).select(
        "labevent_id",
        "subject_id",
        "itemid",
        "charttime",
        "label",
        "fluid",
        "value",
        "valueuom",
    )


def lab_unparsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the format patterns of non-numeric values and their share of each test's rows."""
    # Numeric and missing values are counted too, in one row per test with a null shape.
    unparsed = F.when(lab_value().isNull(), F.col("valuenum")).alias("text")
    pattern_counts = materialize(
        read_table(spark, data_dir, "labevents")
        .groupBy("itemid", unparsed)
        .agg(F.count("*").alias("n"))
        .groupBy("itemid", digit_shape(F.col("text")).alias("shape"))
        .agg(F.sum("n").alias("row_count"), F.min("text").alias("example"))
    )
    item_totals = pattern_counts.groupBy("itemid").agg(
        F.sum("row_count").alias("test_rows")
    )
    return (
        lookup_join(
            pattern_counts.where("shape IS NOT NULL"), item_totals, ["itemid"], "inner"
        )
        .withColumn("test_pct", percent(F.col("row_count"), F.col("test_rows")))
        .drop("test_rows")
    )


def lab_missingness_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each optional column's monthly null rate with its overall rate, to reveal outages."""
    monthly_counts = (
        read_table(spark, data_dir, "labevents")
        .where("charttime IS NOT NULL")
        .groupBy(month_start(F.col("charttime")).alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.expr(f"count_if({name} IS NULL) AS {name}")
                for name in OPTIONAL_COLUMNS
            ),
        )
        .unpivot(
            ["month_start", "row_count"], OPTIONAL_COLUMNS, "column_name", "missing"
        )
    )
    # Each window partition has one row per month.
    window = Window.partitionBy("column_name")
    overall_pct = percent(
        F.sum("missing").over(window), F.sum("row_count").over(window)
    )
    return monthly_counts.select(
        "month_start",
        "column_name",
        "row_count",
        "missing",
        percent(F.col("missing"), F.col("row_count")).alias("missing_pct"),
        overall_pct.alias("overall_pct"),
    )


def lab_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure result arrival delays per month, to help choose a streaming watermark.

    Delays are in whole minutes. ``before_draw`` counts negative delays, which suggest clock errors.
    """
    seconds = clock_seconds(F.col("storetime")) - clock_seconds(F.col("charttime"))
    delays = read_table(spark, data_dir, "labevents").select(
        month_start(F.col("charttime")).alias("month_start"),
        F.floor(seconds / 60).alias("minutes"),
    )
    keys = ["month_start"]
    return (
        distribution.add_cumulative_weights(
            distribution.weighted_values(delays, keys, "minutes"), keys
        )
        .groupBy(*keys)
        .agg(
            F.expr("max(n) AS results"),
            F.expr("sum(if(value < 0, weight, 0)) AS before_draw"),
            *(
                distribution.quantile(q).alias(name)
                for name, q in DELAY_QUANTILES.items()
            ),
        )
    )
