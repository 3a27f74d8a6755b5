"""Idempotency and recovery tests for loads and merges, using synthetic valid and invalid lines."""

from collections import defaultdict
from datetime import date

import pytest

from tests import awkward_records
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_rows_equal,
    create_data_dir,
    to_line_rows,
    collect_sorted_rows,
    inject_failure_once,
    write_files,
)
from wardtally.jobs import loads, merges, validation
from wardtally.jobs.incremental_counts import update_diagnosis_counts
from wardtally.operators.validation import refused
from wardtally.plans.feeds import DIAGNOSES
from wardtally.sources.filesystem import Location


def test_dead_letter_replay_is_idempotent(spark, tmp_path):
    lines = ["header", "1,,,A,9", " 2 ,,,B, 10", " 3,,, ,9", "x,,,C,9"]
    output_dir = str(tmp_path / "output")
    validation.land(
        DIAGNOSES,
        spark,
        write_files(tmp_path, {"diagnoses_icd.csv": lines}),
        output_dir,
    )
    for _ in range(2):
        assert (
            validation.dead_letter_replay(
                spark, f"{tmp_path}/no feed here", output_dir
            ).count()
            == 3
        )

    landed_feed = validation.read_landed_feed(DIAGNOSES, spark, output_dir)
    assert_rows_equal(
        landed_feed.valid().drop("file_name"), [(2, "1", "A", "9"), (3, "2", "B", "10")]
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/validated/diagnoses/outcome=refused").select(
            "line", "error"
        ),
        [(lines[3], "Missing icd_code"), (lines[4], "Invalid subject_id")],
    )


def test_reloading_titled_diagnoses_overwrites_table(spark, awkward_dir, tmp_path):
    for _ in range(2):
        loaded_df = loads.titled_diagnoses_load(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(loaded_df, "titled_diagnoses_load", awkward_dir)


def test_malformed_stays_are_quarantined_with_raw_line(spark, tmp_path):
    valid_line = "1,2,3,MICU,NA,2150-01-01 10:00:00,,1.5"
    errors_by_line = {
        valid_line.replace("1.5", "long"): "Invalid los",
        "1,2": "Expected 8 columns, got 2",
    }
    input_dir = write_files(
        tmp_path / "inbox", {"icustays_1.csv": ["header", valid_line, *errors_by_line]}
    )
    loads.icu_stays_load(spark, input_dir, str(tmp_path))

    valid_df = spark.read.parquet(f"{tmp_path}/icustays/outcome=valid")
    assert_rows_equal(valid_df["stay_id", "last_careunit", "los"], [(3, None, 1.5)])
    quarantine_df = spark.read.parquet(f"{tmp_path}/icustays/outcome=refused")
    assert_rows_equal(quarantine_df["line", "error"], errors_by_line.items())


@pytest.mark.parametrize("committed", [False, True])
def test_incremental_counts_recover_from_failure_before_or_after_commit(
    spark, awkward_dir, tmp_path, monkeypatch, committed
):
    lines_by_file = defaultdict(list)
    for name, _, line in awkward_records.tables()["diagnosis_lines"]:
        lines_by_file[name].append(line)
    first_file, second_file, third_file, fourth_file = sorted(lines_by_file)

    def ingest_files(*file_names):
        write_files(
            tmp_path / "inbox" / "diagnosis_lines",
            {name: lines_by_file[name] for name in file_names},
        )
        return update_diagnosis_counts(spark, f"{tmp_path}/inbox", f"{tmp_path}/output")

    ingest_files(third_file)
    inject_failure_once(monkeypatch, Location, "publish_text", after=committed)
    with pytest.raises(Stop):
        ingest_files(fourth_file)
    ingest_files(first_file, second_file)

    assert_matches_sql(ingest_files(third_file), "update_diagnosis_counts", awkward_dir)
    dead_letters_df = spark.read.parquet(f"{tmp_path}/output/refused_diagnoses").drop(
        "batch"
    )
    assert_rows_equal(
        dead_letters_df,
        collect_sorted_rows(refused(DIAGNOSES.judged(spark, awkward_dir))),
    )


def test_upsert_is_idempotent_after_failure(spark, awkward_dir, tmp_path, monkeypatch):
    inject_failure_once(monkeypatch, Location, "publish_text", call=2)
    with pytest.raises(Stop):
        merges.patient_upsert(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        merged_df = merges.patient_upsert(spark, awkward_dir, str(tmp_path))
        assert_matches_sql(merged_df, "patient_upsert", awkward_dir)
    assert merges.patient_table(spark, str(tmp_path)).version() == 2


def test_late_arriving_file_does_not_overwrite_newer_records(spark, tmp_path):
    lines_by_file = {
        "patients_2.csv": ["header", "007,F,41,,,2150-01-02"],
        "patients_1.csv": ["header", "7,F,40,,,", "8,M,50,,,", "9,M,50,,,soon"],
    }
    for name, lines in lines_by_file.items():
        input_dir = create_data_dir(
            tmp_path / name, patient_lines=to_line_rows({name: lines})
        )
        merges.patient_upsert(spark, input_dir, str(tmp_path))

    patients_df = merges.patient_table(spark, str(tmp_path)).read()
    assert_rows_equal(
        patients_df["subject_id", "age", "dod"],
        [(7, 41, date(2150, 1, 2)), (8, 50, None)],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/patient_updates/outcome=refused")
    assert_rows_equal(
        quarantine_df["line", "error"], [("9,M,50,,,soon", "Invalid dod: soon")]
    )


def test_release_merge_is_idempotent(spark, awkward_dir, tmp_path):
    report_df = merges.lookup_release_merge(spark, awkward_dir, str(tmp_path))
    report_rows = collect_sorted_rows(report_df)
    merged_rows = collect_sorted_rows(
        report_df["icd_code", "icd_version", "long_title"]
    )
    assert {"added", "retitled"} <= {status for *_, status in report_rows}
    dictionary_table = merges.code_dictionary(spark, str(tmp_path))
    version = dictionary_table.version()

    rerun_report_df = merges.lookup_release_merge(spark, awkward_dir, str(tmp_path))
    assert_rows_equal(rerun_report_df, report_rows)
    assert dictionary_table.version() == version
    assert_rows_equal(dictionary_table.read(), merged_rows)


def test_next_release_is_compared_with_merged_dictionary(spark, tmp_path):
    for title in ("first", "second"):
        release_rows = to_line_rows({"release.csv": ["header", f"A,9,{title}"]})
        input_dir = create_data_dir(tmp_path / title, lookup_lines=release_rows)
        report_df = merges.lookup_release_merge(spark, input_dir, str(tmp_path))
    assert_rows_equal(report_df, [("A", "9", "first", "second", "second", "retitled")])
