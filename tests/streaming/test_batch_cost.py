"""Check that a small batch reads and rewrites only the affected partitions of a long history."""

from datetime import datetime, timedelta

import pytest

from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    write_files,
)
from wardtally.jobs.incremental_counts import update_diagnosis_counts
from wardtally.sources.keyed_table import KeyedTable
from wardtally.sources.sinks import PartitionedLog
from wardtally.streaming.results import stream_lab_upsert
from wardtally.streaming.sessions import stream_lab_sessions
from wardtally.streaming.transfers import stream_transfer_lab_join

WEEKS = 20
IDS_PER_RANGE = 1 << 22


def make_timestamp(week, minute=0):
    return datetime(2150, 1, 4) + timedelta(weeks=week, minutes=minute)


def make_lab_result(week, minute=0):
    """Build a lab result row, using a separate ID range for each week."""
    labevent_id = week * IDS_PER_RANGE + minute
    return labevent_id, 1, 1, labevent_id, 1, None, make_timestamp(week, minute)


@pytest.fixture
def partitions_read(monkeypatch):
    """Track which partitions the batches read."""
    partitions = set()
    for table_cls in (KeyedTable, PartitionedLog):

        def spy_read(table, *args, original=table_cls.read, **kwargs):
            df = original(table, *args, **kwargs)
            if args or kwargs:
                partitions.update(
                    path.split("/part=")[1].split("/")[0] for path in df.inputFiles()
                )
            return df

        monkeypatch.setattr(table_cls, "read", spy_read)
    return partitions


@pytest.mark.parametrize(
    "stream, tables",
    [
        (stream_lab_upsert, 1),
        (stream_transfer_lab_join, 1),
        (stream_lab_sessions, 2),
    ],
)
def test_late_row_reads_one_partition_per_table(
    spark, tmp_path, partitions_read, stream, tables
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    add_parquet_file(
        input_dir,
        "services",
        [(1, 1, make_timestamp(week), None, "MED") for week in range(WEEKS)],
    )
    add_parquet_file(
        input_dir, "labevents", [make_lab_result(week) for week in range(WEEKS)]
    )
    stream(spark, str(input_dir), str(output_dir))
    existing_files = set(output_dir.glob("*/**/part=*/**/*.parquet"))
    assert len(existing_files) == WEEKS * tables

    add_parquet_file(
        input_dir, "labevents", [make_lab_result(2, minute=10), make_lab_result(WEEKS)]
    )
    assert_matches_sql(
        stream(spark, str(input_dir), str(output_dir)), stream.__name__, str(input_dir)
    )
    assert len(partitions_read) == tables
    assert (
        len(set(output_dir.glob("*/**/part=*/**/*.parquet")) - existing_files)
        == 2 * tables
    )


def test_new_diagnoses_read_only_affected_subject_partitions(
    spark, tmp_path, partitions_read
):
    def ingest_file(file_name, subject_ids):
        lines = ["header", *(f"{subject_id},,,A,9" for subject_id in subject_ids)]
        write_files(tmp_path / "inbox" / "diagnosis_lines", {file_name: lines})
        return update_diagnosis_counts(spark, f"{tmp_path}/inbox", f"{tmp_path}/output")

    ingest_file("1.csv", [n * IDS_PER_RANGE for n in range(WEEKS)])
    counts_df = ingest_file("2.csv", [2 * IDS_PER_RANGE, WEEKS * IDS_PER_RANGE])
    assert_rows_equal(counts_df["diagnoses", "patients"], [(WEEKS + 2, WEEKS + 1)])
    assert partitions_read == {"2"}
