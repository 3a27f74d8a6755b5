"""Tests that jobs writing typed tables account for every input row. All records are synthetic."""

from datetime import datetime

import pytest

from tests.support import (
    assert_rows_equal,
    create_df,
    create_data_dir,
    session_settings,
    write_files,
)
from wardtally.jobs import cleaning
from wardtally.jobs.cleaning import clean_tables_job
from wardtally.jobs.folder_dictionary import folder_dictionary
from wardtally.jobs.loads import lab_results_load
from wardtally.sources.schemas import STORED_TABLES
from wardtally.sources.sinks import write_csv, write_table


def test_cleaning_assigns_first_matching_outcome_and_is_idempotent(
    spark, tmp_path, as_if_large
):
    patients = [
        (1, "F", None),
        (1, "F", None),
        (1, "f", 5),
        (2, "M", 40),
        (2, "M", 41),
        (3, "M", 121),
    ]
    lab_results = [(1, 1, None, 1, 7)] * 50 + [
        (2, 1, None, 1, 8),
        (3, 2, None, 1, 8),
        (4, 9, None, 1, 7),
    ]
    input_dir = create_data_dir(
        tmp_path / "in", patients=patients, labevents=lab_results, d_labitems=[(7,)]
    )
    expected_clean = [("patients", "clean", 1, 1), ("labevents", "clean", 1, 1)]
    assert_rows_equal(
        clean_tables_job(spark, input_dir, f"{tmp_path}/out"),
        [
            *expected_clean,
            *[
                ("patients", outcome, 1, 1)
                for outcome in ("duplicate", "invalid_gender", "invalid_age")
            ],
            ("patients", "conflict", 2, 1),
            ("labevents", "duplicate", 49, 1),
            *[
                ("labevents", outcome, 1, 1)
                for outcome in ("unknown_test", "patient_quarantined", "orphan")
            ],
        ],
    )
    assert_rows_equal(clean_tables_job(spark, f"{tmp_path}/out/clean"), expected_clean)


def count_scanned_rows(df):
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def test_each_output_scans_only_its_own_rows(spark, tmp_path, monkeypatch):
    lab_results = [(n, 1 if n % 10 else 9, None, 1, 7) for n in [*range(200), 1, 2, 3]]
    input_dir = create_data_dir(
        tmp_path / "in", patients=[(1, "F")], labevents=lab_results, d_labitems=[(7,)]
    )
    scanned_row_counts = {}

    def write_table_spy(df, path):
        scanned_row_counts[path.removeprefix(f"{tmp_path}/out/")] = count_scanned_rows(
            df
        )
        return write_table(df, path)

    monkeypatch.setattr(cleaning, "write_table", write_table_spy)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        clean_tables_job(spark, input_dir, f"{tmp_path}/out")
    assert scanned_row_counts["clean/labevents.parquet"] == 180
    assert scanned_row_counts["quarantine/labevents.parquet"] == 23


@pytest.mark.usefixtures("at_any_size")
def test_preserves_rows_with_nulls_and_writes_empty_outputs(spark, tmp_path):
    valid_row = (1, None, 1, "", None)
    null_subject_row = (None, 5, 1, "a", "9")
    all_null_row = (None,) * 5
    diagnoses = [
        valid_row,
        valid_row,
        null_subject_row,
        all_null_row,
        all_null_row,
        all_null_row,
    ]
    input_dir = create_data_dir(
        tmp_path / "in", patients=[(1, "F")], diagnoses_icd=diagnoses
    )
    clean_tables_job(spark, input_dir, f"{tmp_path}/out")

    def read_table(subdir, table_name):
        return spark.read.parquet(f"{tmp_path}/{subdir}/{table_name}.parquet")

    assert_rows_equal(read_table("out/clean", "diagnoses_icd"), [valid_row])
    duplicates = [
        (*row, "duplicate") for row in (valid_row, all_null_row, all_null_row)
    ]
    orphans = [(*row, "orphan") for row in (null_subject_row, all_null_row)]
    assert_rows_equal(
        read_table("out/quarantine", "diagnoses_icd"), duplicates + orphans
    )
    for table_name in ("patients", "diagnoses_icd", "services"):
        input_dtypes = read_table("in", table_name).dtypes
        assert read_table("out/clean", table_name).dtypes == input_dtypes
        assert read_table("out/quarantine", table_name).dtypes == [
            *input_dtypes,
            ("outcome", "string"),
        ]


def test_lab_results_round_trip_through_csv_and_preserve_unparseable_values(
    spark, tmp_path
):
    non_numeric_values = [
        None,
        "",
        " ",
        "NaN",
        "a\nb",
        "a\r\nb",
        "\r",
        "end\r",
        "\n",
        '"',
        '\\"',
        "#",
        ",",
        "µ😀",
    ]
    collected_at = datetime(2150, 3, 8, 2, 30, 0, 1)
    rows = [
        (n, 2, None, 3, 4, v, collected_at, None, v, v, v)
        for n, v in enumerate([*non_numeric_values, " 4.5e0 "])
    ]
    lab_results_df = create_df(spark, rows, STORED_TABLES["labevents"]).coalesce(2)
    write_csv(lab_results_df, f"{tmp_path}/in/a.csv")
    write_csv(
        lab_results_df.select(*reversed(lab_results_df.columns)), f"{tmp_path}/in/b.csv"
    )

    expected = [(*row[:8], None, *row[9:], row[8]) for row in rows[:-1]]
    expected.append((*rows[-1][:8], 4.5, *rows[-1][9:], None))
    assert_rows_equal(
        lab_results_load(spark, f"{tmp_path}/in", f"{tmp_path}/out"), expected * 2
    )
    assert spark.read.parquet(f"{tmp_path}/out/lab_results/outcome=valid").count() == 4


def test_folder_dictionary_handles_read_errors_and_special_file_names(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", dict.fromkeys(["_x.csv", "bad é.csv", "é.csv"], ["a", "1"])
    )
    # Write an invalid checksum file to force a read error.
    (tmp_path / "in" / ".bad é.csv.crc").write_bytes(b"crc\0\0\0\2\0\0\0\0\0")
    dictionary_df = folder_dictionary(spark, input_dir, f"{tmp_path}/out")
    expected = [("_x.csv", True, 1), ("bad é.csv", False, None), ("é.csv", True, 1)]
    assert_rows_equal(dictionary_df["dataset", "readable", "row_count"], expected)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/unreadable"), [("bad é.csv", "read error")]
    )
