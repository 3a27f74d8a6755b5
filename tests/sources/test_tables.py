"""Tests for typed CSV tables, keyed table upserts and batch appends."""

from datetime import date, datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.support import (
    Stop,
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    get_max_partition_fraction,
    collect_sorted_rows,
    session_settings,
    inject_failure_once,
    write_files,
)
from wardtally import settings
from wardtally.plans.feeds import DIAGNOSES
from wardtally.plans.patients import feature_summary
from wardtally.sources.csv_tables import validate_csv
from wardtally.sources.filesystem import Location
from wardtally.sources.keyed_table import KeyedTable
from wardtally.sources.schemas import STORED_TABLES
from wardtally.sources.sinks import BatchedTable, PartitionedLog, write_csv
from wardtally.sources.tables import read_table

STOCK_SCHEMA = "id long, seen int, name string"
PATIENT_HEADER = "subject_id,gender,anchor_age,anchor_year,anchor_year_group,dod"


def test_csv_read_uses_per_file_headers_and_preserves_text(spark, tmp_path):
    files = {
        "a.csv": [
            f"extra,{PATIENT_HEADER}\r",
            'x,7000000001,F,150.0,2150,"a, ""b""",2150-01-02\r',
        ],
        "_b.csv": [
            ",".join(reversed(PATIENT_HEADER.split(","))),
            'NA,NaN,NULL,40,"",2',
        ],
    }
    write_files(tmp_path / "patients.csv", files)
    complete_row = (7000000001, "F", 150, 2150, 'a, "b"', date(2150, 1, 2))
    assert_rows_equal(
        read_table(spark, str(tmp_path), "patients"),
        [complete_row, (2, "", 40, None, "NaN", None)],
    )


def test_malformed_record_raises_or_is_quarantined(spark, tmp_path):
    bad_lines = {
        "2,F,40,,,03/04/2150": "Invalid dod: 03/04/2150",
        "3,F,40.5,,,": "Invalid anchor_age: 40.5",
        "4,F": "2 fields instead of 6",
    }
    data_dir = write_files(
        tmp_path, {"patients.csv": [PATIENT_HEADER, "1,F,40,,,", *bad_lines]}
    )
    with pytest.raises(
        Exception, match="patients.csv, line 3: Invalid dod: 03/04/2150"
    ):
        read_table(spark, data_dir, "patients").count()

    with session_settings(spark, {settings.QUARANTINE_DIR: f"{tmp_path}/aside"}):
        assert_rows_equal(
            read_table(spark, data_dir, "patients").select("subject_id"), [(1,)]
        )
    quarantine_df = spark.read.parquet(f"{tmp_path}/aside/patients.csv")
    assert_rows_equal(quarantine_df["line", "error"], bad_lines.items())


def test_large_multiline_csv_is_read_in_parallel(spark, sample_dir, tmp_path):
    source_df = read_table(spark, sample_dir, "labevents")
    write_csv(source_df.coalesce(1), f"{tmp_path}/labevents.csv")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "256k"}):
        loaded_df = read_table(spark, str(tmp_path), "labevents")
        assert get_max_partition_fraction(loaded_df) < 0.15
        assert_rows_equal(loaded_df, collect_sorted_rows(source_df))


def get_bytes_read(spark):
    statistics = getattr(
        spark._jvm, "org.apache.hadoop.fs.FileSystem"
    ).getAllStatistics()
    return sum(fs_stats.getBytesRead() for fs_stats in statistics)


@pytest.mark.parametrize("name, passes", [("one line", 3), ('"two\nlines"', 4)])
def test_header_detection_needs_no_extra_file_scan(spark, tmp_path, name, passes):
    records = [f"{n},1,{'x' * 1000}" for n in range(6000)]
    write_files(tmp_path, {"stock.csv": ["id,seen,name", *records, f"0,2,{name}"]})
    bytes_before = get_bytes_read(spark)
    assert (
        validate_csv(spark, str(tmp_path), STOCK_SCHEMA).where("error IS NULL").count()
        == 6001
    )
    assert (
        round(
            (get_bytes_read(spark) - bytes_before)
            / (tmp_path / "stock.csv").stat().st_size
        )
        == passes
    )


@pytest.mark.usefixtures("at_any_size")
@pytest.mark.parametrize("extra", ['"one line"', '"two\nlines"'])
def test_distinguishes_invalid_headers_from_edge_case_rows(spark, tmp_path, extra):
    # These files are synthetic, and some are intentionally malformed.
    files = {
        "extra.csv": [
            f"name,{extra},seen,id\r",
            "a,,1,1\r",
            "",
            "a,,1,1\r",
            ",,,",
            '"b\nc",,,2',
        ],
        "late.csv": ["", "id,seen,name"],
        "blank.csv": ["\r", "3,1,d"],
        "bare.csv": ["id,seen,name"],
        "empty.csv": [],
    }
    validated_df = validate_csv(spark, write_files(tmp_path, files), STOCK_SCHEMA)
    assert_rows_equal(
        validated_df.drop("line", "misfits"),
        [
            ("extra.csv", 2 + extra.count("\n"), 1, 1, "a", None),
            ("extra.csv", 4 + extra.count("\n"), 1, 1, "a", None),
            ("extra.csv", 5 + extra.count("\n"), None, None, None, None),
            ("extra.csv", 6 + extra.count("\n"), 2, None, "b\nc", None),
            ("late.csv", 2, None, None, None, "The header lacks "),
            ("blank.csv", 2, None, None, None, "The header lacks id, seen, name"),
        ],
    )


def test_csv_round_trip_preserves_commas_quotes_padding_and_line_breaks(
    spark, tmp_path
):
    charttime = datetime(2150, 3, 8, 2, 30, 0, 1)
    rows = [(1, 2, None, 3, 4, "\\", charttime, None, " 4.0 ", "µg", 'one,\n"two" \\"')]
    write_csv(
        create_df(spark, rows, STORED_TABLES["labevents"]), f"{tmp_path}/labevents.csv"
    )
    assert_rows_equal(read_table(spark, str(tmp_path), "labevents"), rows)


def test_csv_export_directory_supports_typed_queries_and_feeds(
    spark, sample_dir, tmp_path
):
    for file_name in ["patients.csv", "diagnoses_icd.csv.gz"]:
        relation = duckdb.read_parquet(
            f"{sample_dir}/{file_name.partition('.')[0]}.parquet"
        )
        relation.write_csv(str(tmp_path / file_name))

    assert_matches_sql(
        feature_summary(spark, str(tmp_path)), "feature_summary", sample_dir
    )
    diagnoses_df = read_table(spark, sample_dir, "diagnoses_icd")
    assert DIAGNOSES.judged(spark, str(tmp_path)).count() == diagnoses_df.count()


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="services"):
        read_table(spark, str(tmp_path), "services")


@pytest.fixture
def table(spark, tmp_path):
    stock_table = KeyedTable(
        spark, str(tmp_path), STOCK_SCHEMA, ["id"], F.expr("id div 10")
    )
    stock_table.seed(create_df(spark, [(1, 5, "one"), (11, 5, "eleven")], STOCK_SCHEMA))
    return stock_table


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, table):
    table.upsert(create_df(spark, [(1, 1, None), (21, 1, "new")], STOCK_SCHEMA))
    assert_rows_equal(table.read(), [(1, 1, None), (11, 5, "eleven"), (21, 1, "new")])
    assert sorted(path.name for path in tmp_path.glob("version=2/part=*")) == [
        "part=0",
        "part=2",
    ]
    assert table.superseded_folders() == [f"{tmp_path}/version=1/part=0"]
    assert_rows_equal(table.read(version=1), [(1, 5, "one"), (11, 5, "eleven")])


def test_writer_deletes_only_its_own_superseded_partitions(spark, tmp_path, table):
    table.upsert(create_df(spark, [(1, 2, None)], STOCK_SCHEMA))
    next_writer = KeyedTable(
        spark, str(tmp_path), STOCK_SCHEMA, ["id"], F.expr("id div 10")
    )
    for version in range(3, 8):
        next_writer.upsert(create_df(spark, [(1, version, None)], STOCK_SCHEMA))
    retained_versions = sorted(
        path.parent.name for path in tmp_path.glob("version=*/part=0")
    )
    assert retained_versions == ["version=1", "version=2", "version=6", "version=7"]
    assert_rows_equal(next_writer.read(version=6), [(1, 6, None), (11, 5, "eleven")])


def test_upsert_keeps_latest_row_per_key(spark, table):
    changes = [
        (1, 4, "older"),
        (1, None, "undated"),
        (11, 6, "newer"),
        (11, 7, "newest"),
    ]
    table.upsert(create_df(spark, changes, STOCK_SCHEMA), newest_by=["seen"])
    assert_rows_equal(table.read(), [(1, 5, "one"), (11, 7, "newest")])


def test_failed_upsert_leaves_table_unchanged(spark, table, monkeypatch):
    original_rows = collect_sorted_rows(table.read())
    inject_failure_once(monkeypatch, Location, "publish_text")
    with pytest.raises(Stop):
        table.upsert(create_df(spark, [(1, 9, "lost"), (31, 9, "lost")], STOCK_SCHEMA))
    assert_rows_equal(table.read(), original_rows)
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        table.upsert(create_df(spark, [(12, 9, "later")], STOCK_SCHEMA))
    assert_rows_equal(table.read(), [*original_rows, (12, 9, "later")])


def test_batch_append_is_idempotent(spark, tmp_path):
    log = BatchedTable(spark, f"{tmp_path}/log", "id long")
    assert_rows_equal(log.read(), [])
    for batch_id in (0, 1, 1):
        log.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows_equal(log.read(), [(0,), (1,)])
    assert_rows_equal(log.read(before=1), [(0,)])


def test_batch_retry_replaces_all_partitions_of_previous_attempt(spark, tmp_path):
    log = PartitionedLog(spark, f"{tmp_path}/log", "id long", F.expr("id div 10"))
    for batch_id, ids in [(0, [1, 11]), (1, [2, 22]), (1, [3]), (2, [4])]:
        log.append(create_df(spark, zip(ids), "id long"), batch_id)
    assert_rows_equal(log.read({0, 2, 5}, before=2), [(1,), (3,)])
