"""Sessionize lab draws by inactivity gap, with exact results regardless of late arrivals.

Spark's session windows require a watermark, which drops late rows, and process all of a patient's
sessions in one task. Instead, this module stores sessions partitioned by week and draws partitioned
by specimen ID range. Each batch reads and rewrites only the weeks around its draws, and reads only
the ranges needed to deduplicate specimens, so its cost does not grow with the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardtally.functions.times import MINUTES_PER_DAY, minutes, time_bucket, week_number
from wardtally.operators.frames import union_all
from wardtally.operators.joins import lookup_join
from wardtally.operators.temporal import sessions, weeks_near
from wardtally.sources.keyed_table import KeyedTable, id_range_partition
from wardtally.sources.sinks import PartitionedLog
from wardtally.streaming.runner import AVAILABLE_NOW, Pace, StreamJob
from wardtally.workspace import stage, working_folder

GAP_MINUTES = 30
DRAWS_SCHEMA = (
    "subject_id bigint, charttime timestamp_ntz, specimen_id bigint, results bigint"
)
SESSIONS_SCHEMA = """
    subject_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, results bigint,
    specimens bigint, specimen_ranges array<bigint>"""
SESSION_KEY = ["subject_id", "session_start"]
# The few sessions that last over a day, such as a placeholder subject's, have their own partition.
LONG_SESSIONS_PARTITION = 1 << 32


def stream_lab_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Group each patient's lab results into sessions separated by gaps of over 30 minutes."""
    job = StreamJob(spark, data_dir, output_dir, pace)
    draws_log = PartitionedLog(
        spark, job.path("lab_draws"), DRAWS_SCHEMA, id_range_partition("specimen_id")
    )
    table = KeyedTable(
        spark, job.path("lab_sessions"), SESSIONS_SCHEMA, SESSION_KEY, _partition()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each batch commits one table version, so replays of committed batches can be skipped.
        if table.version() > batch_id:
            return
        with working_folder(spark) as work_dir:
            new_draws = stage(
                batch_df.groupBy(*batch_df.columns).agg(F.count("*").alias("results")),
                work_dir,
            )
            updates = (
                _recompute_affected_partitions(
                    table, draws_log, new_draws, batch_id, work_dir
                )
                if batch_id
                else ((), _sessionise(new_draws))
            )
            draws_log.append(new_draws, batch_id)
            table.replace_partitions(*updates)

    lab_results = job.read("labevents").where("charttime IS NOT NULL")
    job.run(
        lab_sessions=job.each_batch(
            lab_results["subject_id", "charttime", "specimen_id"], process_batch
        )
    )
    return table.read().drop("specimen_ranges")


def _partition() -> Column:
    start = F.col("session_start")
    is_long = F.col("session_end") > start + minutes(MINUTES_PER_DAY)
    return F.when(is_long, LONG_SESSIONS_PARTITION).otherwise(week_number(start))


def _sessionise(draws: DataFrame) -> DataFrame:
    session_draws = sessions(draws, "subject_id", "charttime", GAP_MINUTES)
    return session_draws.groupBy(*SESSION_KEY).agg(
        (F.max("charttime") + minutes(GAP_MINUTES)).alias("session_end"),
        F.sum("results").alias("results"),
        F.count_distinct("specimen_id").alias("specimens"),
        F.collect_set(id_range_partition("specimen_id")).alias("specimen_ranges"),
    )


def _recompute_affected_partitions(
    table: KeyedTable,
    draws_log: PartitionedLog,
    new_draws: DataFrame,
    batch_id: int,
    work_dir: str,
) -> tuple[set[int], DataFrame]:
    """Return the partitions affected by the new draws and their full updated contents."""
    candidate_partitions = weeks_near(
        new_draws, "charttime", MINUTES_PER_DAY, GAP_MINUTES
    ) | {LONG_SESSIONS_PARTITION}
    stored_sessions = table.read(parts=candidate_partitions)
    candidate_sessions = stored_sessions.join(
        new_draws.select("subject_id").distinct(), "subject_id", "left_semi"
    )
    chained_sessions = stage(
        _chain_overlapping_sessions(candidate_sessions, _sessionise(new_draws)),
        work_dir,
    )

    required_ranges = (
        chained_sessions.where("NOT is_base")
        .select(F.explode("specimen_ranges"))
        .distinct()
    )
    prior_draws = draws_log.read(
        {partition for (partition,) in required_ranges.collect()}, before=batch_id
    )
    merged_sessions = _merge_sessions(chained_sessions, prior_draws, new_draws)

    replaced_sessions = chained_sessions.where("is_stored").select(
        *SESSION_KEY, "session_end"
    )
    affected_partitions = table.partitions_of(
        replaced_sessions.union(
            _summarise_chains(chained_sessions).select(*replaced_sessions.columns)
        )
    )
    unchanged_sessions = table.read(parts=affected_partitions).join(
        replaced_sessions, SESSION_KEY, "left_anti"
    )
    return affected_partitions, unchanged_sessions.unionByName(merged_sessions)


def _chain_overlapping_sessions(
    stored_sessions: DataFrame, new_sessions: DataFrame
) -> DataFrame:
    """Group overlapping sessions into chains and keep the chains that contain a new session.

    Each row gets its chain's ``start``, and ``is_base`` marks the chain's stored session with the
    most specimens. The window functions run over sessions, never individual draws.
    """
    all_sessions = union_all(
        df.withColumn("is_stored", F.lit(df is stored_sessions))
        for df in (stored_sessions, new_sessions)
    )
    subject_window = Window.partitionBy("subject_id").orderBy(
        "session_start", "is_stored"
    )
    max_prior_end = F.max("session_end").over(
        subject_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    chain_start = F.when(
        ~(F.col("session_start") <= max_prior_end).eqNullSafe(True),
        F.col("session_start"),
    )
    all_sessions = all_sessions.withColumn("start", chain_start).withColumn(
        "start", F.max("start").over(subject_window)
    )

    chain_window = Window.partitionBy("subject_id", "start")
    rank_window = chain_window.orderBy(
        F.desc("is_stored"), F.desc("specimens"), "session_start"
    )
    flag_columns = {
        "is_base": F.col("is_stored") & (F.row_number().over(rank_window) == 1),
        "is_unchanged": F.bool_and("is_stored").over(chain_window),
    }
    return all_sessions.withColumns(flag_columns).where("NOT is_unchanged")


def _summarise_chains(chained_sessions: DataFrame) -> DataFrame:
    """Aggregate each chain into one row, with ``specimens`` counting only the base session."""
    summaries = chained_sessions.groupBy("subject_id", "start").agg(
        F.max("session_end").alias("session_end"),
        F.sum("results").alias("results"),
        F.expr("sum(if(is_base, specimens, 0)) AS specimens"),
        F.array_distinct(F.flatten(F.collect_set("specimen_ranges"))).alias(
            "specimen_ranges"
        ),
        F.expr("max(if(is_base, session_start, NULL)) AS base_start"),
        F.expr("max(if(is_base, session_end, NULL)) AS base_end"),
    )
    return summaries.withColumnRenamed("start", "session_start")


def _merge_sessions(
    chained_sessions: DataFrame, prior_draws: DataFrame, new_draws: DataFrame
) -> DataFrame:
    """Merge each chain into a single session.

    A base session can span years, so its specimens are not recounted. ``prior_draws`` must contain
    all earlier draws of any specimen that appears in a chain outside its base session.
    """
    summaries = _summarise_chains(chained_sessions)
    days = F.explode(
        F.sequence(_day_bucket("session_start"), _day_bucket("session_end"))
    ).alias("day")
    sessions_by_day = summaries.select(
        *SESSION_KEY, "session_end", "base_start", "base_end", days
    )
    draws = union_all(
        [prior_draws.withColumn("is_old", F.lit(True)), new_draws]
    ).select("*", _day_bucket("charttime"))
    extra_specimen_counts = (
        lookup_join(
            draws.where("specimen_id IS NOT NULL"),
            sessions_by_day,
            ["subject_id", "day"],
            "inner",
        )
        .where("charttime BETWEEN session_start AND session_end")
        .groupBy(*SESSION_KEY, "specimen_id")
        .agg(
            F.expr(
                "bool_or(is_old AND charttime BETWEEN base_start AND base_end) AS in_base"
            )
        )
        .groupBy(*SESSION_KEY)
        .agg(F.expr("count_if(in_base IS NOT TRUE) AS further"))
    )
    merged_sessions = summaries.join(extra_specimen_counts, SESSION_KEY, "left")
    merged_sessions = merged_sessions.withColumn(
        "specimens", F.expr("specimens + nvl(further, 0)")
    )
    return merged_sessions.drop("base_start", "base_end", "further")


def _day_bucket(time_col: str) -> Column:
    return time_bucket(F.col(time_col), MINUTES_PER_DAY).alias("day")
