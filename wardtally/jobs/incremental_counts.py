"""Update diagnosis counts incrementally as files arrive, without reprocessing loaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.operators.frames import union_all
from wardtally.operators.joins import lookup_join
from wardtally.plans.feeds import DIAGNOSES
from wardtally.sources.keyed_table import KeyedTable, id_range_partition
from wardtally.sources.routed_lines import RoutedLines
from wardtally.sources.schemas import DIAGNOSIS_KEY
from wardtally.sources.sinks import BatchedTable, PartitionedLog
from wardtally.workspace import scratch_folder, run_concurrently, stage, working_folder

COUNTS_SCHEMA = """
    icd_code string, icd_version string, diagnoses bigint, patients bigint,
    first_file string, last_file string"""
COUNTED_PATIENTS_SCHEMA = "icd_code string, icd_version string, subject_id string"
DEAD_LETTERS_SCHEMA = "file_name string, line_no bigint, line string, error string"


def update_diagnosis_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored per-diagnosis counts from files that have not been loaded yet.

    Distinct patient counts are not additive across runs, so the job also tracks counted patients,
    partitioned by ID range. Each run reads only the partitions for its own subjects. Publishing
    the counts is the final step and commits the batch. Partial output from an interrupted run is
    ignored and then overwritten by the next run, which reuses the batch ID.
    """
    output_dir = output_dir or scratch_folder(spark)
    counts = KeyedTable(
        spark, f"{output_dir}/diagnosis_counts", COUNTS_SCHEMA, DIAGNOSIS_KEY
    )
    loaded_files = BatchedTable(spark, f"{output_dir}/loaded_files", "file_name string")
    partition_expr = id_range_partition(F.col("subject_id").try_cast("bigint"))
    counted_patients = PartitionedLog(
        spark, f"{output_dir}/counted_patients", COUNTED_PATIENTS_SCHEMA, partition_expr
    )
    dead_letters = BatchedTable(
        spark, f"{output_dir}/refused_diagnoses", DEAD_LETTERS_SCHEMA
    )

    batch_id = counts.version()
    new_files = DIAGNOSES.deliveries(spark, data_dir).without(
        loaded_files.read(before=batch_id)
    )
    if loaded_files.append(new_files.file_names(), batch_id).isEmpty():
        return counts.read()

    validated = DIAGNOSES.judge(new_files.numbered_lines())
    with working_folder(spark) as work_dir:
        routed = RoutedLines.write(validated, f"{work_dir}/{DIAGNOSES.name}")
        records = routed.valid()
        history = counted_patients.read(
            counted_patients.partitions_of(records), before=batch_id
        )
        new_patients = stage(_find_uncounted_patients(records, history), work_dir)
        run_concurrently(
            spark,
            [
                lambda: counted_patients.append(new_patients, batch_id),
                lambda: dead_letters.append(routed.refused(), batch_id),
            ],
        )
        counts.replace(_merge_counts(counts.read(), records, new_patients))
    return counts.read()


def _find_uncounted_patients(records: DataFrame, history: DataFrame) -> DataFrame:
    """Return new diagnosis-patient pairs, shuffling only the history of this batch's subjects."""
    subjects = records.select("subject_id").distinct()
    subject_history = lookup_join(history, subjects, ["subject_id"], "left_semi")
    return (
        records.select(*history.columns)
        .distinct()
        .join(subject_history, history.columns, "left_anti")
    )


def _merge_counts(
    counts: DataFrame, records: DataFrame, new_patients: DataFrame
) -> DataFrame:
    counts_by_file = records.groupBy(*DIAGNOSIS_KEY, "file_name").agg(
        F.count("*").alias("diagnoses")
    )
    increments = [
        counts_by_file.selectExpr(
            "*", "file_name AS first_file", "file_name AS last_file"
        ),
        new_patients.groupBy(*DIAGNOSIS_KEY).agg(F.count("*").alias("patients")),
    ]
    return (
        union_all([counts, *increments])
        .groupBy(*DIAGNOSIS_KEY)
        .agg(
            F.sum("diagnoses").alias("diagnoses"),
            F.sum("patients").alias("patients"),
            F.min("first_file").alias("first_file"),
            F.max("last_file").alias("last_file"),
        )
    )
