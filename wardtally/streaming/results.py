"""Streaming jobs for individual lab results: latest-version upserts and outlier alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardtally.functions.times import month_start
from wardtally.operators.joins import Lookup
from wardtally.operators.outliers import outliers
from wardtally.plans.lab_results import filter_numeric_results
from wardtally.sources.keyed_table import KeyedTable, id_range_partition
from wardtally.sources.tables import read_parquet, read_table
from wardtally.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

CURRENT_RESULT_SCHEMA = """
    labevent_id bigint, subject_id bigint, itemid bigint, charttime timestamp_ntz,
    storetime timestamp_ntz, valuenum string, valueuom string"""
# The row with the latest storetime is current. The other columns are deterministic tie-breakers.
LATEST_ORDER_COLUMNS = [
    "storetime",
    "valuenum",
    "charttime",
    "subject_id",
    "itemid",
    "valueuom",
]
MIN_BASELINE_RESULTS = 30


def stream_lab_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest row per lab result, handling duplicates, corrections and late data."""
    job = StreamJob(spark, data_dir, output_dir, pace)
    path = job.path("current_results")
    table = KeyedTable(
        spark,
        path,
        CURRENT_RESULT_SCHEMA,
        ["labevent_id"],
        id_range_partition("labevent_id"),
    )
    writer = job.each_batch(
        job.read("labevents"), lambda df, _: table.upsert(df, LATEST_ORDER_COLUMNS)
    )
    job.run(current_results=writer)
    return table.read()


def stream_lab_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    history: DataFrame | None = None,
) -> DataFrame:
    """Alert on results more than three standard deviations from the test's mean in prior months.

    Baselines are computed at startup from ``history``, which defaults to the stored lab results.
    A test's latest baseline applies to all months after its history ends.
    """
    job = StreamJob(spark, data_dir, output_dir, pace)
    if history is None:
        history = read_table(spark, data_dir, "labevents")
    baselines = Lookup(monthly_baselines(history), ["itemid"])
    df = baselines.join_to(_with_month(job.read("labevents")), "inner")
    as_of_df = df.where(
        "month > last_month AND (month <= next_month OR next_month IS NULL)"
    )
    alerts_df = outliers(as_of_df).selectExpr(
        "labevent_id",
        "subject_id",
        "itemid",
        "charttime",
        "value",
        "side",
        "n AS baseline_results",
    )
    path = job.path("lab_alerts")
    job.run(lab_alerts=alerts_df.writeStream.format("parquet").option("path", path))
    return read_parquet(spark, path, alerts_df.schema)


def monthly_baselines(results_df: DataFrame) -> DataFrame:
    """Compute cumulative ``n``, ``mean`` and ``stddev`` per test through each ``last_month``.

    ``next_month`` is the test's next month with results, if any. Monthly moments are centered on
    the first month's mean before being accumulated, which keeps the sums of squares small.
    """
    monthly_df = (
        _with_month(results_df)
        .groupBy("itemid", "month")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("avg(value) AS centre"),
            F.expr("var_pop(value) AS variance"),
            F.expr("min(value) AS least"),
            F.expr("max(value) AS greatest"),
        )
    )
    # Each window partition has only one row per month.
    window = Window.partitionBy("itemid").orderBy("month")
    count, origin = F.col("size"), F.col("origin")
    offset = F.col("centre") - origin
    cumulative_df = monthly_df.withColumn(
        "origin", F.first("centre").over(window)
    ).select(
        "itemid",
        F.col("month").alias("last_month"),
        F.lead("month").over(window).alias("next_month"),
        origin,
        F.sum(count).over(window).alias("n"),
        F.sum(count * offset).over(window).alias("total"),
        F.sum(count * (F.col("variance") + offset * offset))
        .over(window)
        .alias("squares"),
        (F.min("least").over(window) < F.max("greatest").over(window)).alias("varies"),
    )
    return cumulative_df.where(f"varies AND n >= {MIN_BASELINE_RESULTS}").selectExpr(
        "itemid",
        "last_month",
        "next_month",
        "n",
        "origin + total / n AS mean",
        "sqrt((squares - total * total / n) / (n - 1)) AS stddev",
    )


def _with_month(results_df: DataFrame) -> DataFrame:
    numeric_df = filter_numeric_results(results_df.where("charttime IS NOT NULL"))
    return numeric_df.withColumn("month", month_start(F.col("charttime")))
