"""Idempotent jobs that merge incoming files into stored tables."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.functions.numbers import identifier
from wardtally.functions.times import strict_date
from wardtally.jobs.validation import land
from wardtally.operators.frames import union_all
from wardtally.operators.ranking import max_row_per_key
from wardtally.operators.validation import (
    LINE_ID,
    LineSchema,
    data_lines,
    rule,
    validate,
)
from wardtally.plans.diagnoses import deduplicate_titles
from wardtally.plans.feeds import LOOKUP, PATIENTS
from wardtally.sources.filesystem import Location
from wardtally.sources.keyed_table import KeyedTable, id_range_partition
from wardtally.sources.routed_lines import RoutedLines
from wardtally.sources.schemas import DIAGNOSIS_KEY, STORED_TABLES
from wardtally.sources.sinks import write_table
from wardtally.sources.tables import read_table
from wardtally.workspace import scratch_folder, run_concurrently

# Each row stores its source file and line number, so older records cannot overwrite newer ones.
STORED_PATIENT_SCHEMA = """
    subject_id bigint, gender string, age int, dod date, file_name string, line_no bigint"""


def patient_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by :func:`patient_upsert`."""
    path = f"{output_dir}/patient_table"
    return KeyedTable(
        spark,
        path,
        STORED_PATIENT_SCHEMA,
        ["subject_id"],
        id_range_partition("subject_id"),
    )


def code_dictionary(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by :func:`lookup_release_merge`."""
    path = f"{output_dir}/code_dictionary"
    return KeyedTable(spark, path, STORED_TABLES["d_icd_diagnoses"], DIAGNOSIS_KEY)


def patient_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the patient feed into the patient table, keeping the latest record per subject.

    The table is seeded from ``patients`` with one row per subject. ``action`` describes the change
    relative to the seed data: ``inserted``, ``updated``, ``unchanged``, or ``kept`` for a subject
    absent from the feed.
    """
    output_dir = output_dir or scratch_folder(spark)
    table = patient_table(spark, output_dir)
    patients = read_table(spark, data_dir, "patients").selectExpr(
        "subject_id", "gender", "anchor_age AS age", "dod"
    )
    seed_rows = max_row_per_key(patients, ["subject_id"], ["dod", "age", "gender"])
    lines = PATIENTS.deliveries(spark, data_dir).numbered_lines()
    validated = validate(data_lines(lines), _build_stored_patient_layout())
    routed, _ = run_concurrently(
        spark,
        [
            lambda: RoutedLines.write(validated, f"{output_dir}/patient_updates"),
            lambda: table.seed(union_all([seed_rows, table.read(version=0)])),
        ],
    )
    table.upsert(_get_latest_unmerged_records(routed.valid(), table))

    baseline = table.read(version=1).selectExpr(
        "subject_id", "struct(gender, age, dod) AS before"
    )
    action = """
        CASE WHEN before IS NULL THEN 'inserted'
             WHEN file_name IS NULL THEN 'kept'
             WHEN before <=> struct(gender, age, dod) THEN 'unchanged'
             ELSE 'updated' END AS action"""
    compared = table.read().join(baseline, "subject_id", "left")
    return compared.selectExpr("subject_id", "gender", "age", "dod", action)


def lookup_release_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a new release into the stored code dictionary and report the changes.

    The dictionary is seeded from ``d_icd_diagnoses``. Retired codes are retained so that historical
    diagnoses keep their titles. Merging the same release again produces the same report.
    """
    output_dir = output_dir or scratch_folder(spark)
    dictionary = code_dictionary(spark, output_dir)
    seed_rows = deduplicate_titles(read_table(spark, data_dir, "d_icd_diagnoses")).toDF(
        *DIAGNOSIS_KEY, "long_title"
    )
    routed, _ = run_concurrently(
        spark,
        [
            lambda: land(LOOKUP, spark, data_dir, output_dir),
            lambda: dictionary.seed(seed_rows),
        ],
    )
    release = deduplicate_titles(routed.valid()).withColumnRenamed("title", "new_title")
    baseline_version = _get_baseline_version(
        release, dictionary, f"{output_dir}/last_release.json"
    )
    baseline = dictionary.read(baseline_version).selectExpr(
        *DIAGNOSIS_KEY, "long_title AS old_title", "true AS stored"
    )
    status = """
        CASE WHEN stored IS NULL THEN 'added'
             WHEN new_title IS NULL THEN 'retired'
             WHEN new_title = old_title THEN 'unchanged'
             ELSE 'retitled' END AS status"""
    compared = baseline.join(release, DIAGNOSIS_KEY, "full").selectExpr(
        *DIAGNOSIS_KEY,
        "old_title",
        "new_title",
        "nvl(new_title, old_title) AS long_title",
        status,
    )
    report = write_table(compared, f"{output_dir}/release_changes")
    if dictionary.version() == baseline_version:
        dictionary.upsert(report.where("status IN ('added', 'retitled')"))
    return report


def _get_latest_unmerged_records(records: DataFrame, table: KeyedTable) -> DataFrame:
    """Return each subject's latest record unless already merged, so old files cause no rewrites."""
    latest = max_row_per_key(records, ["subject_id"], LINE_ID)
    stored = table.read(parts=table.partitions_of(records))
    merged_line_ids = stored.select("subject_id", F.struct(*LINE_ID).alias("merged"))
    is_newer = F.col("merged").isNull() | (F.struct(*LINE_ID) > F.col("merged"))
    return latest.join(merged_line_ids, "subject_id", "left").where(is_newer)


def _get_baseline_version(
    release: DataFrame, dictionary: KeyedTable, state_path: str
) -> int:
    """Return the dictionary version when this release was first seen, tracked in a state file."""
    digest = release.agg(F.bit_xor(F.xxhash64(*release.columns))).first()[0]
    state_file = Location(release.sparkSession, state_path)
    state = (
        json.loads(state_file.read_text() or "null") if state_file.exists() else None
    )
    if state is None or state["digest"] != digest:
        state = {"digest": digest, "version": dictionary.version()}
        state_file.write_text(json.dumps(state))
    return state["version"]


def _build_stored_patient_layout() -> LineSchema:
    """Extend the feed's rules to match the table's types: bigint ``subject_id``, date ``dod``."""
    feed_schema = PATIENTS.layout()
    id_text = feed_schema.values["subject_id"]
    dod_text = feed_schema.values["dod"]
    subject_id = identifier(id_text)
    dod = strict_date(dod_text)
    rules = [
        *feed_schema.rules,
        rule(subject_id.isNotNull(), "Oversized subject_id"),
        rule((dod_text == "") | dod.isNotNull(), "Invalid dod: ", dod_text),
    ]
    return LineSchema(
        feed_schema.width,
        rules,
        {**feed_schema.values, "subject_id": subject_id, "dod": dod},
    )
