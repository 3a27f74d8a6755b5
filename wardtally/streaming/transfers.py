"""A stream-stream join that finds every match, however late either side arrives.

This requires retaining all rows from both sides. Spark's built-in stream-stream join keeps them in
the state store, which suits hours of data but not years, so they are stored as Parquet partitioned
by week instead. Each batch reads only the weeks around its rows, filtered to its own admissions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.functions.times import week_number
from wardtally.operators.frames import union_all
from wardtally.operators.joins import lookup_join
from wardtally.operators.temporal import interval_join, weeks_near
from wardtally.sources.sinks import BatchedTable, PartitionedLog
from wardtally.streaming.runner import AVAILABLE_NOW, Pace, StreamJob
from wardtally.workspace import stage, working_folder

FOLLOW_UP_MINUTES = 6 * 60
EVENT_TIME = "coalesce(transfertime, charttime)"
TRANSFER_COLUMNS = ["hadm_id", "transfertime", "curr_service"]
RESULT_COLUMNS = ["hadm_id", "labevent_id", "itemid", "charttime"]
MATCH_SCHEMA = """
    hadm_id bigint, transfertime timestamp_ntz, curr_service string, labevent_id bigint,
    itemid bigint, charttime timestamp_ntz"""


def stream_transfer_lab_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Join each service transfer to the admission's lab results from the next six hours."""
    job = StreamJob(spark, data_dir, output_dir, pace)
    week_partition = week_number(F.expr(EVENT_TIME))
    event_log = PartitionedLog(
        spark, job.path("transfers_and_results"), MATCH_SCHEMA, week_partition
    )
    matches = BatchedTable(spark, job.path("results_after_transfer"), MATCH_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with working_folder(spark) as work_dir:
            new_events = stage(batch_df, work_dir)
            margin_minutes = FOLLOW_UP_MINUTES
            prior_events = event_log.read(
                (
                    weeks_near(new_events, EVENT_TIME, margin_minutes, margin_minutes)
                    if batch_id
                    else ()
                ),
                batch_id,
            )
            matches.append(_find_new_pairs(new_events, prior_events), batch_id)
            event_log.append(new_events, batch_id)

    events = union_all(
        [
            _select_transfers(job.read("services")),
            _select_results(job.read("labevents")),
        ]
    )
    job.run(results_after_transfer=job.each_batch(events, process_batch))
    return matches.read()


def _find_new_pairs(new_events: DataFrame, prior_events: DataFrame) -> DataFrame:
    """Return the transfer-result pairs in which at least one row is new.

    Each pair is emitted once, by the batch that contains its last-arriving row.
    """
    prior_candidates = lookup_join(
        prior_events, new_events.select("hadm_id").distinct(), ["hadm_id"], "left_semi"
    )
    join_inputs = [
        (
            _select_transfers(new_events),
            _select_results(new_events).union(_select_results(prior_candidates)),
        ),
        (_select_transfers(prior_candidates), _select_results(new_events)),
    ]
    return union_all(
        interval_join(
            transfers,
            results,
            ["hadm_id"],
            "transfertime",
            "charttime",
            FOLLOW_UP_MINUTES,
        )
        for transfers, results in join_inputs
    )


def _select_transfers(events: DataFrame) -> DataFrame:
    return events.where("hadm_id IS NOT NULL AND transfertime IS NOT NULL").select(
        *TRANSFER_COLUMNS
    )


def _select_results(events: DataFrame) -> DataFrame:
    return events.where("hadm_id IS NOT NULL AND charttime IS NOT NULL").select(
        *RESULT_COLUMNS
    )
