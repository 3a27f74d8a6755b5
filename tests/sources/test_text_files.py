"""Tests for reading delivered files line by line."""

import gzip

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    create_df,
    to_line_rows,
    session_settings,
    write_files,
)
from wardtally.operators.validation import data_lines
from wardtally.plans.feeds import PATIENTS
from wardtally.sources.text_files import find_deliveries


def assert_reads_as(spark, data_dir, files):
    deliveries = find_deliveries(spark, str(data_dir), "drop")
    expected = [(name, n, line, n == 1) for name, n, line in to_line_rows(files)]
    assert_rows_equal(deliveries.numbered_lines(), expected)
    assert_rows_equal(
        deliveries.lines(), [(name, *rest) for name, _, *rest in expected]
    )


@pytest.mark.usefixtures("at_any_size")
def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    files = {
        f"{name}.csv": [
            "header",
            *("" if n % 7 == 0 else f"{name},{n // 2}" for n in range(size)),
        ]
        for name, size in {
            "large": 5000,
            "middling": 700,
            "small": 3,
            "bare": 0,
        }.items()
    }
    write_files(tmp_path, files)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3k"}):
        lines_df = find_deliveries(spark, str(tmp_path), "drop").lines()
        assert lines_df.select(F.spark_partition_id()).distinct().count() > 10
        assert_reads_as(spark, tmp_path, files)


def test_small_file_headers_are_detected_regardless_of_partition_config(
    spark, tmp_path
):
    files = {f"{n}.csv": ["header", str(n), "header"] for n in range(20)}
    write_files(tmp_path, files)
    packing_conf = {
        "spark.sql.files.maxPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "0",
    }
    with session_settings(spark, packing_conf):
        original_conf = spark.conf.getAll
        assert_reads_as(spark, tmp_path, files)
        assert spark.conf.getAll == original_conf


def test_small_files_are_packed_into_few_partitions(spark, tmp_path):
    files = {f"{n}.csv": ["header", "", str(n)] for n in range(2000)}
    lines_df = find_deliveries(
        spark, write_files(tmp_path, files), "drop"
    ).numbered_lines()
    rows = (
        lines_df.select("*", F.spark_partition_id().alias("task"))
        .drop("is_header")
        .collect()
    )
    assert sorted(row[:3] for row in rows) == sorted(to_line_rows(files))
    assert len({row.task for row in rows}) < 100


def test_handles_line_endings_bom_and_compression(spark, tmp_path):
    content = "\ufeffhead\r\n a\rb \r\n\r\nlast".encode()
    (tmp_path / "plain.csv").write_bytes(content)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(content))
    lines = ["head", " a\rb ", "", "last"]
    assert_reads_as(spark, tmp_path, {"plain.csv": lines, "packed.csv.gz": lines})


def test_file_names_are_not_treated_as_globs_or_url_escapes(spark, tmp_path):
    names = [
        "a b+c%20.csv",
        "a+b.csv",
        "[1]*{x}?.csv",
        "ü, copy.csv",
        "k=v.csv",
        "_x.csv",
        ".y",
    ]
    files = {name: [name] for name in names}
    write_files(tmp_path / "in [box]" / "drop", files)
    assert_reads_as(spark, tmp_path / "in [box]", files)


def test_directory_of_part_files_is_read_as_one_file(spark, tmp_path):
    parts = {"part-0": ["head", "a", "b"], "part-1": ["head"], "part-2": ["head", "c"]}
    write_files(tmp_path / "export.csv", {**parts, "_SUCCESS": []})
    deliveries = find_deliveries(spark, tmp_path.as_uri(), "drop")
    assert_rows_equal(
        deliveries.numbered_lines()["line_no", "line"],
        enumerate(["head", "a", "b", "c"], 1),
    )
    assert_rows_equal(
        data_lines(deliveries.lines()), [("export.csv", line) for line in "abc"]
    )


def test_excluded_files_are_never_opened(spark, tmp_path):
    # The gzip files are intentionally corrupt, so opening one would fail.
    files = {
        "new.csv": ["x"],
        "old.gz": ["?"],
        "other.gz": ["?"],
        "next.gz._COPYING_": ["?"],
    }
    write_files(tmp_path / "drop", files)
    processed_df = create_df(spark, [("old.gz",)], "file_name string")
    deliveries = find_deliveries(spark, str(tmp_path), "drop")
    selected = deliveries.without(processed_df).where(F.col("file_name") != "other.gz")
    assert_rows_equal(selected.lines(), [("new.csv", "x", True)])


def test_feed_selects_matching_top_level_files(spark, tmp_path):
    matching = ["patients.csv", "patients_21500101.csv"]
    others = ["patients_notes.csv", "services.csv"]
    data_dir = write_files(tmp_path, dict.fromkeys(matching + others, ["x"]))
    assert_rows_equal(
        PATIENTS.deliveries(spark, data_dir).file_names(),
        [(name,) for name in matching],
    )


def test_missing_feed_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="patient_lines"):
        PATIENTS.deliveries(spark, str(tmp_path))
