"""Tests that the study jobs write all expected output tables."""

import pyarrow.parquet as pq

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    run_duckdb_sql,
    write_files,
)
from wardtally.jobs.folder_dictionary import folder_dictionary
from wardtally.jobs.lab_anomalies import lab_anomaly_job
from wardtally.jobs.patient_study import patient_study_job
from wardtally.jobs.sample_extract import PATIENT_TABLES, patient_sample_extract
from wardtally.plans.profiles import STUDY_TABLES
from wardtally.sources.tables import read_table
from wardtally.statements import load_statement

ANALYSES = [
    "patient_features",
    "feature_summary",
    "age_histogram",
    "age_density_curve",
    "age_diagnosis_scatter",
    "burden_box_by_mortality",
    "deaths_by_month",
    "top_diagnoses_of_deceased",
    "table_preview",
]


def test_patient_study(spark, awkward_dir, tmp_path):
    patient_study_job(spark, awkward_dir, str(tmp_path))
    for name in ANALYSES:
        assert_matches_sql(spark.read.parquet(f"{tmp_path}/{name}"), name, awkward_dir)
    for name, tables in {
        "column_info": STUDY_TABLES,
        "null_patterns": ["patients"],
    }.items():
        _, reference_rows = run_duckdb_sql(awkward_dir, load_statement(name))
        output_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert_rows_equal(
            output_df, [row for row in reference_rows if row[0] in tables]
        )


def test_lab_analysis(spark, awkward_dir, tmp_path):
    potassium_stats = (
        lab_anomaly_job(spark, awkward_dir, str(tmp_path))
        .where("scope = 'match'")
        .first()
    )
    letter_values_df = spark.read.parquet(f"{tmp_path}/lab_letter_values")
    assert_matches_sql(letter_values_df, "lab_letter_values", awkward_dir)
    assert (tmp_path / "potassium.txt").read_text().splitlines() == [
        f"Potassium results: {potassium_stats.results}",
        f"Over three standard deviations from the mean: {potassium_stats.outliers}",
    ]


def test_folder_dictionary_handles_unreadable_files(spark, tmp_path):
    lines_by_file = {
        "small.csv": ["a,b", "1,"],
        "tall.csv": ["c", "1", "2", "NA", "4"],
        "ragged.csv": ["a", "1,2"],
        "blank.csv": ["", "1"],
        "void.csv": [],
        "tall, copy.csv": ["c"],
        "notes.txt": ["c"],
    }
    input_dir = write_files(tmp_path / "inbox", lines_by_file)
    # These bytes are deliberately invalid UTF-8.
    (tmp_path / "inbox" / "binary.csv").write_bytes(b"a\n\xff\xfe\n")
    folder_dictionary(spark, input_dir, str(tmp_path))

    assert pq.read_table(tmp_path / "dictionary")["row_count"].to_pylist() == [
        4,
        1,
        *[None] * 4,
    ]
    assert dict(collect_sorted_rows(spark.read.parquet(f"{tmp_path}/unreadable"))) == {
        "ragged.csv": "a row is wider than the header",
        "blank.csv": "no header",
        "void.csv": "no lines",
        "binary.csv": "not UTF-8 text",
    }
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/columns"),
        [("small.csv", 1, "a"), ("small.csv", 2, "b"), ("tall.csv", 1, "c")],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/missing_top20"),
        [(1, "small.csv", 2, "b", 1, 100.0), (2, "tall.csv", 1, "c", 1, 25.0)],
    )


def test_extract_contains_exactly_the_sampled_rows(spark, awkward_dir, tmp_path):
    patient_sample_extract(spark, awkward_dir, str(tmp_path))

    def read_extract(name, schema):
        path = f"{tmp_path}/extract/{name}.csv"
        # Use a null marker that never occurs in the data, or Spark reads a quoted "" as null too.
        return spark.read.csv(
            path, schema, header=True, escape='"', multiLine=True, nullValue="\0"
        )

    sampled_subjects_df = read_extract("sampled_subjects", "subject_id long")
    for name in PATIENT_TABLES:
        source_df = read_table(spark, awkward_dir, name)
        expected_df = source_df.join(
            sampled_subjects_df, "subject_id", "left_semi"
        ).select(*source_df.columns)
        assert_rows_equal(
            read_extract(name, source_df.schema), collect_sorted_rows(expected_df)
        )
