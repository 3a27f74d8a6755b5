"""Apply data quality checks to split tables into clean and quarantined rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally import settings
from wardtally.operators.frames import union_all
from wardtally.operators.joins import Lookup, lookup_join
from wardtally.plans.quality import patient_invalid_flags
from wardtally.sources.sinks import write_table
from wardtally.sources.tables import read_table
from wardtally.workspace import scratch_folder, run_concurrently, stage, working_folder

CLINICAL_TABLES = [
    "diagnoses_icd",
    "labevents",
    "drgcodes",
    "procedures_icd",
    "services",
]
CLEAN = "clean"


def clean_tables_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish clean tables and quarantine invalid, duplicate and orphan rows.

    ``clean`` has the same layout as the input, with one valid row per patient. ``quarantine`` holds
    all other rows in full, with the first matching ``outcome``: ``duplicate``; for patients
    ``invalid_gender``, ``invalid_age`` or ``conflict`` (several valid rows for one subject); for
    other tables ``orphan``, ``patient_quarantined`` or ``unknown_test``. Values are not modified.
    Returns row and subject counts per table and outcome.
    """
    output_dir = output_dir or scratch_folder(spark)
    lab_items = read_table(spark, data_dir, "d_labitems")
    write_table(lab_items, f"{output_dir}/clean/d_labitems.parquet")
    with working_folder(spark) as work_dir:
        patients = _stage_by_outcome(
            _validate_patients(read_table(spark, data_dir, "patients")), work_dir
        )
        is_clean = F.bool_or("is_clean").alias("is_clean")
        subjects = Lookup(patients.groupBy("subject_id").agg(is_clean), ["subject_id"])

        def publish(name: str) -> DataFrame:
            if name == "patients":
                return _publish(patients, name, output_dir)
            validated = _validate_records(
                read_table(spark, data_dir, name), subjects, lab_items
            )
            return _publish(_stage_by_outcome(validated, work_dir), name, output_dir)

        written = run_concurrently(
            spark, (partial(publish, n) for n in ["patients", *CLINICAL_TABLES])
        )
    return (
        union_all(written)
        .groupBy("table_name", "outcome")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("subject_id").alias("subjects"),
        )
    )


def _deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))


def _first_matching_outcome(**conditions: Column) -> Column:
    outcomes = (F.when(condition, name) for name, condition in conditions.items())
    return F.coalesce(*outcomes, F.lit(CLEAN)).alias("outcome")


def _validate_patients(patients: DataFrame) -> DataFrame:
    rows = _deduplicate_with_counts(patients).select("*", *patient_invalid_flags())
    valid = rows.where("invalid_gender IS NOT TRUE AND invalid_age IS NOT TRUE")
    conflicts = (
        valid.groupBy("subject_id")
        .agg(F.count("*").alias("rivals"))
        .where("rivals > 1")
    )
    outcome = _first_matching_outcome(
        invalid_gender=F.col("invalid_gender"),
        invalid_age=F.col("invalid_age"),
        conflict=F.col("rivals").isNotNull(),
    )
    flagged = lookup_join(rows, conflicts, ["subject_id"], sizes_from=patients)
    return flagged.select(*patients.columns, "copies", outcome)


def _validate_records(
    records: DataFrame, subjects: Lookup, lab_items: DataFrame
) -> DataFrame:
    rows = subjects.join_to(_deduplicate_with_counts(records), sizes_from=records)
    violations = {
        "orphan": F.col("is_clean").isNull(),
        "patient_quarantined": ~F.col("is_clean"),
    }
    if "itemid" in records.columns:
        known_items = lab_items.selectExpr("itemid", "true AS is_known").distinct()
        rows = lookup_join(rows, known_items, ["itemid"], sizes_from=records)
        violations["unknown_test"] = F.col("is_known").isNull()
    return rows.select(
        *records.columns, "copies", _first_matching_outcome(**violations)
    )


def _stage_by_outcome(validated: DataFrame, work_dir: str) -> DataFrame:
    """Stage rows partitioned so that clean, rejected and duplicated rows can be read separately."""
    flags = {"is_clean": F.col("outcome") == CLEAN, "is_repeated": F.col("copies") > 1}
    return stage(validated.withColumns(flags), work_dir, list(flags))


def _publish(staged: DataFrame, name: str, output_dir: str) -> DataFrame:
    """Write the clean and quarantine tables, then read back each row's subject and outcome."""

    def filter_staged(condition: str) -> DataFrame:
        return staged.where(condition).drop("is_clean", "is_repeated")

    clean = filter_staged("is_clean").drop("copies", "outcome")
    quarantined = (
        filter_staged("NOT is_clean")
        .drop("copies")
        .unionByName(_explode_duplicates(filter_staged("is_repeated")))
    )
    clean = write_table(clean, f"{output_dir}/clean/{name}.parquet")
    quarantined = write_table(quarantined, f"{output_dir}/quarantine/{name}.parquet")
    written = quarantined.unionByName(clean.withColumn("outcome", F.lit(CLEAN)))
    return written.select(F.lit(name).alias("table_name"), "outcome", "subject_id")


def _explode_duplicates(duplicates: DataFrame) -> DataFrame:
    """Expand each row to ``copies - 1`` rows, splitting large counts across tasks to avoid skew."""
    spark = duplicates.sparkSession
    step = settings.hot_group_rows(spark)
    return (
        duplicates.withColumn("first", F.expr(f"explode(sequence(2, copies, {step}))"))
        .repartition(settings.shuffle_partitions(spark))
        .withColumn(
            "copy",
            F.expr(f"explode(sequence(first, least(first + {step - 1}, copies)))"),
        )
        .withColumn("outcome", F.lit("duplicate"))
        .drop("copies", "first", "copy")
    )
