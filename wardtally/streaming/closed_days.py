"""Daily lab counts that are published once, for consumers that cannot handle updates.

Spark's built-in watermark tracks the maximum event time, so one mistyped year would make every
subsequent row late, and it silently drops late rows. This watermark ignores event times far ahead
of the bulk of the data, and late rows are retained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardtally.operators.frames import union_all
from wardtally.plans.lab_results import lab_value
from wardtally.sources.keyed_table import KeyedTable
from wardtally.sources.schemas import STORED_TABLES
from wardtally.sources.sinks import BatchedTable
from wardtally.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

WATERMARK_DELAY_DAYS = 21
# An event time more than this many days ahead of the rest does not advance the watermark.
MAX_GAP_DAYS = 90

CLOSED_DAYS_SCHEMA = "day date, results bigint, numeric_results bigint"
ALL_DAYS_SCHEMA = f"{CLOSED_DAYS_SCHEMA}, is_closed boolean"


def stream_closed_lab_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Publish each day's final lab counts exactly once, when the watermark passes that day.

    A day closes once a specimen drawn three weeks after its end has been seen. Every row is
    accounted for: it is counted in ``closed_lab_days``, counted in an open day in ``lab_days``, or
    written to ``uncounted_results`` because it has no event time or its day was already closed.
    """
    job = StreamJob(spark, data_dir, output_dir, pace)
    state = KeyedTable(spark, job.path("lab_days"), ALL_DAYS_SCHEMA, ["day"])
    closed_sink = BatchedTable(spark, job.path("closed_lab_days"), CLOSED_DAYS_SCHEMA)
    uncounted_sink = BatchedTable(
        spark, job.path("uncounted_results"), STORED_TABLES["labevents"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each batch commits one state version, so a replayed batch can be detected and skipped.
        if state.version() > batch_id:
            return
        state_df = state.read()
        # Safe to broadcast: there is at most one row per calendar day.
        closed_df = F.broadcast(state_df.where("is_closed").select("day", "is_closed"))
        dated_df = batch_df.selectExpr("*", "date(charttime) AS day").join(
            closed_df, "day", "left"
        )
        is_open = F.col("day").isNotNull() & F.col("is_closed").isNull()
        uncounted_sink.append(dated_df.where(~is_open), batch_id)

        days_df = _with_watermark(
            _merge_daily_counts(state_df, dated_df.where(is_open))
        ).persist()
        try:
            closed_sink.append(
                days_df.where("day < watermark AND NOT was_closed"), batch_id
            )
            state.replace(
                days_df.withColumn("is_closed", F.expr("day < watermark OR was_closed"))
            )
        finally:
            days_df.unpersist()

    job.run(closed_lab_days=job.each_batch(job.read("labevents"), process_batch))
    return closed_sink.read()


def _merge_daily_counts(days_df: DataFrame, results_df: DataFrame) -> DataFrame:
    is_numeric = lab_value().isNotNull().cast("bigint").alias("numeric_results")
    return (
        union_all(
            [days_df, results_df.select("day", F.lit(1).alias("results"), is_numeric)]
        )
        .groupBy("day")
        .agg(
            F.sum("results").alias("results"),
            F.sum("numeric_results").alias("numeric_results"),
            F.expr("bool_or(is_closed) IS TRUE AS was_closed"),
        )
    )


def _with_watermark(days_df: DataFrame) -> DataFrame:
    """Add ``watermark``, the earliest day that stays open. The window has only one row per day.

    The watermark trails the latest day reachable from the median result date without crossing a gap
    of more than ``MAX_GAP_DAYS``.
    """
    window = Window.orderBy("day")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_reached = 2 * F.sum("results").over(window) >= F.sum("results").over(
        full_window
    )
    gap_ok = F.date_diff(F.lead("day").over(window), "day") <= MAX_GAP_DAYS
    df = days_df.withColumn(
        "end", F.when(median_reached & ~gap_ok.eqNullSafe(True), F.col("day"))
    )
    return df.withColumn(
        "watermark", F.date_sub(F.min("end").over(full_window), WATERMARK_DELAY_DAYS)
    )
