"""Streaming aggregations over event-time windows.

Lab results can arrive weeks late and must still be counted, so these streams keep every window open
for updates. This is affordable because state grows with the number of windows rather than the
number of rows. See :mod:`closed_days` for the alternative that uses a watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wardtally.functions.numbers import percent
from wardtally.functions.times import MINUTES_PER_DAY, minutes
from wardtally.operators.frames import union_all
from wardtally.plans.lab_results import lab_value
from wardtally.sources.keyed_table import KeyedTable
from wardtally.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

# After a daily window ends, its results count as on time for an hour and are accepted for a day.
GRACE_MINUTES = 60
ALLOWED_LATENESS_MINUTES = MINUTES_PER_DAY


def stream_lab_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily summary statistics for each lab test as results arrive."""
    job = StreamJob(spark, data_dir, output_dir, pace)
    aggregates = (
        _read_timestamped_results(job)
        .groupBy(_daily_window_start("charttime"), "itemid")
        .agg(
            F.count("*").alias("results"),
            F.count("value").alias("numeric_results"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean"),
        )
    )
    window_end = (F.col("window_start") + minutes(MINUTES_PER_DAY)).alias("window_end")
    daily_stats = aggregates.select(
        "window_start", "itemid", window_end, *aggregates.columns[2:]
    )
    return _run_windowed_aggregate(job, "lab_daily", daily_stats, "itemid")


def stream_lab_sliding(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track the rate of missing or non-numeric lab values in 24-hour windows sliding by 6 hours."""
    job = StreamJob(spark, data_dir, output_dir, pace)
    aggregates = (
        _read_timestamped_results(job)
        .groupBy(F.window("charttime", "24 hours", "6 hours"))
        .agg(
            F.expr("count(*) AS results"),
            F.expr("count(*) - count(valuenum) AS missing"),
            F.expr("count(valuenum) - count(value) AS non_numeric"),
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
        )
        .withColumn(
            "unusable_pct", percent(F.expr("missing + non_numeric"), F.col("results"))
        )
    )
    return _run_windowed_aggregate(job, "lab_sliding", aggregates)


def stream_late_lab_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count each day's lab results as on time, accepted late, or dropped for being too late.

    Lateness is based on each row's ``storetime`` rather than processing time, so a backfill gives
    the same counts as a live run. Dropped rows are written to ``too_late_results``.
    """
    job = StreamJob(spark, data_dir, output_dir, pace)
    arrival_time = F.col("storetime")
    window_end = _daily_window_start("charttime") + minutes(MINUTES_PER_DAY)
    lateness_status = (
        F.when(
            arrival_time >= window_end + minutes(ALLOWED_LATENESS_MINUTES), "dropped"
        )
        .when(arrival_time >= window_end + minutes(GRACE_MINUTES), "late_accepted")
        .otherwise("on_time")
    )
    results = job.read("labevents").where("charttime IS NOT NULL")
    aggregates = (
        results.groupBy(_daily_window_start("charttime"))
        .agg(
            *(
                F.count_if(lateness_status == status).alias(status)
                for status in ("on_time", "late_accepted", "dropped")
            )
        )
        .withColumn("results", F.expr("on_time + late_accepted"))
    )
    dropped_writer = results.where(lateness_status == "dropped").writeStream.format(
        "parquet"
    )
    side_output = dropped_writer.option("path", job.path("too_late_results"))
    return _run_windowed_aggregate(
        job, "lab_lateness", aggregates, too_late_results=side_output
    )


def stream_activity_union(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Union the lab result, procedure and transfer streams and count daily events by type."""
    job = StreamJob(spark, data_dir, output_dir, pace)
    event_sources = {
        "lab_results": ("labevents", "coalesce(charttime, storetime)"),
        "procedures": ("procedures_icd", "CAST(chartdate AS timestamp_ntz)"),
        "transfers": ("services", "transfertime"),
    }
    events = union_all(
        job.read(table).selectExpr(
            f"{time_expr} AS event_time", f"true AS {event_type}"
        )
        for event_type, (table, time_expr) in event_sources.items()
    )
    aggregates = (
        events.where("event_time IS NOT NULL")
        .groupBy(_daily_window_start("event_time"))
        .agg(
            *(F.count(event_type).alias(event_type) for event_type in event_sources),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )
    return _run_windowed_aggregate(job, "daily_activity", aggregates)


def _read_timestamped_results(job: StreamJob) -> DataFrame:
    return (
        job.read("labevents")
        .where("charttime IS NOT NULL")
        .withColumn("value", lab_value())
    )


def _daily_window_start(time_col: str) -> Column:
    return F.col(time_col).cast("date").cast("timestamp_ntz").alias("window_start")


def _run_windowed_aggregate(
    job: StreamJob,
    name: str,
    aggregates: DataFrame,
    *extra_keys: str,
    **side_outputs: DataStreamWriter,
) -> DataFrame:
    """Upsert a windowed aggregate into a table, rewriting only the affected year partitions."""
    keys = ["window_start", *extra_keys]
    table = KeyedTable(
        job.spark, job.path(name), aggregates.schema, keys, F.year("window_start")
    )
    job.run(**{name: job.keep_current(aggregates, table)}, **side_outputs)
    return table.read()
