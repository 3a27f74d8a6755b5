"""Check that streams produce the same result regardless of arrival order, batching or restarts."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward_records
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    inject_failure_once,
)
from wardtally.sources.keyed_table import KeyedTable
from wardtally.sources.sinks import BatchedTable, PartitionedLog
from wardtally.sources.tables import read_table
from wardtally.streaming import (
    closed_days,
    feeds,
    results,
    sessions,
    transfers,
    windows,
)
from wardtally.streaming.runner import Pace

# For each stream, the write after which to inject a failure, before Spark commits the batch.
FAILURE_POINTS = {
    feeds.stream_validate_diagnoses: (BatchedTable, "append", 1),
    feeds.stream_patient_totals: (KeyedTable, "replace_partitions", 1),
    results.stream_lab_upsert: (KeyedTable, "replace_partitions", 1),
    sessions.stream_lab_sessions: (KeyedTable, "replace_partitions", 1),
    transfers.stream_transfer_lab_join: (PartitionedLog, "append", 1),
    windows.stream_lab_daily: (KeyedTable, "replace_partitions", 1),
    windows.stream_lab_sliding: (KeyedTable, "replace_partitions", 1),
    windows.stream_late_lab_results: (KeyedTable, "replace_partitions", 1),
    windows.stream_activity_union: (KeyedTable, "replace_partitions", 1),
}


class IncrementalSource:
    """Writes the edge-case records to an input directory in three shuffled batches."""

    def __init__(self, input_dir):
        self.folder = input_dir
        self.tables = awkward_records.tables()
        add_parquet_file(input_dir, "lookup_lines", self.tables.pop("lookup_lines"))
        for rows in self.tables.values():
            random.Random(8).shuffle(rows)

    def deliver(self, batch):
        for name, rows in self.tables.items():
            add_parquet_file(self.folder, name, rows[batch::3])
        return str(self.folder)


@pytest.fixture
def arrivals(tmp_path):
    return IncrementalSource(tmp_path / "inbox")


@pytest.mark.parametrize("stream", FAILURE_POINTS, ids=lambda stream: stream.__name__)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, arrivals, tmp_path, monkeypatch, stream
):
    output_dir = str(tmp_path / "output")
    stream(spark, arrivals.deliver(0), output_dir)
    inject_failure_once(monkeypatch, *FAILURE_POINTS[stream], after=True)
    with pytest.raises(StreamingQueryException, match="Stop"):
        stream(spark, arrivals.deliver(1), output_dir)

    input_dir = arrivals.deliver(2)
    assert_matches_sql(stream(spark, input_dir, output_dir), stream.__name__, input_dir)
    assert not spark.streams.active


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "stream", [sessions.stream_lab_sessions, transfers.stream_transfer_lab_join]
)
def test_hot_keys_with_one_file_per_batch(spark, awkward_dir, stream):
    result_df = stream(spark, awkward_dir, pace=Pace(files_per_batch=1))
    assert_matches_sql(result_df, stream.__name__, awkward_dir)


def test_alerts_are_raised_once_across_runs(spark, awkward_dir, arrivals, tmp_path):
    history_df = read_table(spark, awkward_dir, "labevents")
    output_dir = str(tmp_path / "output")
    for batch in range(3):
        alerts_df = results.stream_lab_alerts(
            spark, arrivals.deliver(batch), output_dir, history=history_df
        )
    assert collect_sorted_rows(alerts_df)
    assert_matches_sql(alerts_df, "stream_lab_alerts", awkward_dir)


def make_lab_results(*times, **columns):
    return [
        {"subject_id": 1, "specimen_id": 1, "charttime": time, **columns}
        for time in times
    ]


def test_latest_baseline_applies_after_history_ends(spark, tmp_path):
    def make_rows(month, value):
        return make_lab_results(
            datetime(2150, month, 1), itemid=1, labevent_id=month, valuenum=str(value)
        )

    # The mean is 5 and the standard deviation is exactly 1.
    add_parquet_file(
        tmp_path / "past",
        "labevents",
        [*make_rows(1, 4) * 15, *make_rows(1, 6) * 15, *make_rows(1, 5)],
    )
    add_parquet_file(
        tmp_path,
        "labevents",
        [*make_rows(1, 99), *make_rows(2, 8), *make_rows(3, 1.9), *make_rows(9, 99)],
    )
    history_df = read_table(spark, f"{tmp_path}/past", "labevents")
    alerts_df = results.stream_lab_alerts(spark, str(tmp_path), history=history_df)
    assert_rows_equal(
        alerts_df["labevent_id", "side", "baseline_results"],
        [(3, "low", 31), (9, "high", 31)],
    )


def test_late_event_merges_sessions_across_month_boundary(spark, tmp_path):
    january_time = datetime(2150, 1, 31, 23, 30)
    february_time = datetime(2150, 2, 1, 0, 30)
    add_parquet_file(
        tmp_path, "labevents", make_lab_results(january_time, february_time)
    )
    assert (
        sessions.stream_lab_sessions(spark, str(tmp_path), f"{tmp_path}/output").count()
        == 2
    )

    add_parquet_file(tmp_path, "labevents", make_lab_results(datetime(2150, 2, 1)))
    merged_df = sessions.stream_lab_sessions(spark, str(tmp_path), f"{tmp_path}/output")
    assert_rows_equal(merged_df, [(1, january_time, datetime(2150, 2, 1, 1), 3, 1)])


def test_long_running_session_is_extended_without_sorting_history(
    spark, tmp_path, monkeypatch
):
    def make_event(step, specimen_id):
        charttime = datetime(2150, 1, 1) + timedelta(minutes=20 * step)
        return {"subject_id": 1, "specimen_id": specimen_id, "charttime": charttime}

    def ingest_events(events):
        add_parquet_file(tmp_path, "labevents", events)
        return sessions.stream_lab_sessions(spark, str(tmp_path), f"{tmp_path}/output")

    ingest_events([make_event(step, specimen_id=step) for step in range(5000)])
    ingest_events([{"subject_id": 1, "specimen_id": 1}])
    row_counts = []
    original_sessions = sessions.sessions

    def spy_sessions(df, *args):
        row_counts.append(df.count())
        return original_sessions(df, *args)

    monkeypatch.setattr(sessions, "sessions", spy_sessions)
    duplicate = make_event(7, 7)
    late = make_event(9, -1)
    next_event = make_event(5000, 5000)
    repeat_specimen = make_event(5001, 3)
    sessions_df = ingest_events(
        [duplicate, late, next_event, repeat_specimen, make_event(6000, 3)]
    )

    assert_rows_equal(sessions_df["results", "specimens"], [(5004, 5002), (1, 1)])
    assert_matches_sql(sessions_df, "stream_lab_sessions", str(tmp_path))
    assert max(row_counts) < 10


def test_results_past_allowed_lateness_go_to_side_output(spark, tmp_path):
    day = datetime(2150, 1, 1)
    too_late = datetime(2150, 1, 3)
    for storetime in [
        None,
        datetime(2150, 1, 2, 0, 59),
        datetime(2150, 1, 2, 1),
        too_late,
    ]:
        add_parquet_file(
            tmp_path, "labevents", make_lab_results(day, storetime=storetime)
        )
    counts_df = windows.stream_late_lab_results(
        spark, str(tmp_path), f"{tmp_path}/output"
    )
    assert_rows_equal(counts_df, [(day, 2, 1, 1, 3)])
    dropped_df = spark.read.parquet(f"{tmp_path}/output/too_late_results")
    assert_rows_equal(dropped_df.select("storetime"), [(too_late,)])


def test_closed_day_is_never_updated(spark, tmp_path):
    closed_day = datetime(2150, 1, 1)
    open_day = datetime(2150, 1, 20)
    for latest_day in (datetime(2150, 2, 1), datetime(2150, 2, 15)):
        add_parquet_file(
            tmp_path,
            "labevents",
            make_lab_results(closed_day, open_day, latest_day, valuenum="1"),
        )
        days_df = closed_days.stream_closed_lab_days(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
    assert_rows_equal(days_df, [(date(2150, 1, 1), 1, 1), (date(2150, 1, 20), 2, 2)])


def test_far_future_timestamp_causes_no_data_loss(spark, tmp_path):
    january = datetime(2150, 1, 1)
    february = datetime(2150, 2, 1)
    for times in (
        [datetime(2250, 1, 1)],
        [january] * 100 + [february],
        [february, january, None],
    ):
        add_parquet_file(tmp_path, "labevents", make_lab_results(*times))
        days_df = closed_days.stream_closed_lab_days(
            spark, str(tmp_path), f"{tmp_path}/output"
        )

    assert_rows_equal(days_df, [(date(2150, 1, 1), 100, 0)])
    state_df = KeyedTable(
        spark, f"{tmp_path}/output/lab_days", closed_days.ALL_DAYS_SCHEMA, ["day"]
    ).read()
    open_days_df = state_df.where("NOT is_closed").select("day", "results")
    assert_rows_equal(open_days_df, [(date(2150, 2, 1), 2), (date(2250, 1, 1), 1)])
    uncounted_df = spark.read.parquet(f"{tmp_path}/output/uncounted_results")
    assert_rows_equal(uncounted_df.select("charttime"), [(january,), (None,)])
