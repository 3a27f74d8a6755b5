"""Data quality checks for validity, uniqueness, referential integrity and consistency."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.operators import integrity
from wardtally.operators.frames import alias_columns, union_all
from wardtally.operators.joins import Lookup, lookup_join
from wardtally.sources import schemas
from wardtally.sources.schemas import (
    DIAGNOSIS_KEY,
    GENDERS,
    ICD_VERSIONS,
    MAX_AGE,
    MIN_AGE,
)
from wardtally.sources.tables import read_table, read_tables
from wardtally.workspace import run_concurrently

MIN_CONTAINMENT = 0.9
KEY_TYPES = ("bigint", "string")
ACTIVITY_TIMES = {
    "labevents": "charttime",
    "procedures_icd": "chartdate",
    "services": "transfertime",
}


def patient_invalid_flags() -> list[Column]:
    """Return the ``invalid_gender`` and ``invalid_age`` flags. A null age is not flagged."""
    return alias_columns(
        invalid_gender=~F.col("gender").isin(*GENDERS).eqNullSafe(True),
        invalid_age=F.col("anchor_age").between(MIN_AGE, MAX_AGE).eqNullSafe(False),
    )


def invalid_patient_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the patient rows whose gender is not exactly M or F or whose age is out of range."""
    patients = read_table(spark, data_dir, "patients")
    flagged = patients.select(
        "subject_id", "gender", "anchor_age", *patient_invalid_flags()
    )
    return flagged.where("invalid_gender OR invalid_age")


def orphan_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the diagnoses whose ``subject_id`` is null or missing from the patients table."""
    patient_ids = (
        read_table(spark, data_dir, "patients").select("subject_id").distinct()
    )
    diagnoses = read_table(spark, data_dir, "diagnoses_icd")
    return lookup_join(diagnoses, patient_ids, ["subject_id"], "left_anti").withColumn(
        "reason", F.expr("if(subject_id IS NULL, 'no_subject', 'unknown_subject')")
    )


def duplicate_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in each table."""
    return union_all(
        _add_labels(integrity.duplicate_summary(table), table_name=name)
        for name, table in read_tables(spark, data_dir).items()
    )


def candidate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each table's candidate key, distinguishing exact duplicates from conflicting rows."""
    tables = read_tables(spark, data_dir)

    def check_key(name: str) -> DataFrame:
        summary = integrity.key_summary(tables[name], schemas.EXPECTED_KEYS[name])
        return _add_labels(summary, table_name=name)

    return union_all(
        run_concurrently(spark, (partial(check_key, name) for name in tables))
    )


def relationship_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphans, matches and unreferenced parents for each declared foreign key."""
    tables = read_tables(spark, data_dir)
    return union_all(
        _add_labels(
            integrity.relationship_summary(tables[child], tables[parent], key),
            child_table=child,
            parent_table=parent,
        )
        for child, parent, key in schemas.RELATIONSHIPS
    )


def foreign_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer foreign keys from column values, using a 90% containment threshold."""
    tables = read_tables(spark, data_dir)
    searches = [
        lambda dtype=dtype: integrity.find_inclusion_dependencies(
            tables, dtype, MIN_CONTAINMENT
        )
        for dtype in KEY_TYPES
    ]
    return union_all(run_concurrently(spark, searches))


def unmatched_diagnosis_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List codes not in the dictionary, flagging matches after cleaning or in another version."""
    known_codes = (
        read_table(spark, data_dir, "d_icd_diagnoses").select(*DIAGNOSIS_KEY).distinct()
    )
    diagnoses = read_table(spark, data_dir, "diagnoses_icd")
    coded_diagnoses = diagnoses.where(
        "icd_code IS NOT NULL AND icd_version IS NOT NULL"
    )
    unmatched = (
        lookup_join(coded_diagnoses, known_codes, DIAGNOSIS_KEY, "left_anti")
        .groupBy(*DIAGNOSIS_KEY)
        .agg(
            F.count("*").alias("diagnoses"),
            F.count_distinct("subject_id").alias("patients"),
        )
        .selectExpr(
            "*", "upper(trim(icd_code)) AS code", "trim(icd_version) AS version"
        )
    )
    cleaned_key_lookup = known_codes.selectExpr(
        "icd_code AS code", "icd_version AS version", "1 AS cleaned"
    )
    any_version_lookup = known_codes.selectExpr("icd_code", "1 AS elsewhere").distinct()
    return (
        unmatched.join(cleaned_key_lookup, ["code", "version"], "left")
        .join(any_version_lookup, "icd_code", "left")
        .selectExpr(
            *DIAGNOSIS_KEY,
            "diagnoses",
            "patients",
            "cleaned IS NOT NULL AS matches_when_cleaned",
            "elsewhere IS NOT NULL AS in_other_version",
        )
    )


def codes_in_both_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes in both ICD versions and count the diagnoses that are ambiguous by code alone."""
    version_filters = {
        version: F.col("icd_version") == version for version in ICD_VERSIONS
    }
    title_aggs = {
        f"title_{v}": F.min(F.when(cond, F.col("long_title")))
        for v, cond in version_filters.items()
    }
    count_aggs = {
        f"diagnoses_{v}": F.count_if(cond) for v, cond in version_filters.items()
    }
    ambiguous_codes = (
        read_table(spark, data_dir, "d_icd_diagnoses")
        .where(F.col("icd_version").isin(*ICD_VERSIONS))
        .groupBy("icd_code")
        .agg(
            *alias_columns(
                **title_aggs, in_both=F.min("icd_version") < F.max("icd_version")
            )
        )
        .where("in_both")
        .drop("in_both")
    )
    counts = (
        read_table(spark, data_dir, "diagnoses_icd")
        .groupBy("icd_code")
        .agg(*alias_columns(**count_aggs))
    )
    return ambiguous_codes.join(counts, "icd_code", "left").fillna(0, list(count_aggs))


def activity_after_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients with lab results, procedures or transfers dated after their date of death."""
    deceased = read_table(spark, data_dir, "patients").where("dod IS NOT NULL")
    deaths = Lookup(
        deceased.groupBy("subject_id").agg(F.max("dod").alias("dod")), ["subject_id"]
    )
    activity = union_all(
        read_table(spark, data_dir, name)
        .where(f"{time_col} IS NOT NULL")
        .selectExpr(
            "subject_id", f"'{name}' AS source", f"date({time_col}) AS day", "1 AS n"
        )
        for name, time_col in ACTIVITY_TIMES.items()
    )
    if not deaths.is_small:
        # The lookup is too large to broadcast, so pre-aggregate by day to reduce the shuffle.
        activity = activity.groupBy("subject_id", "source", "day").agg(
            F.sum("n").alias("n")
        )
    return (
        deaths.join_to(activity, "inner", may_be_skewed=False)
        .where("day > dod")
        .groupBy("subject_id", "source", "dod")
        .agg(F.sum("n").alias("row_count"), F.max("day").alias("last_date"))
        .withColumn("days_after", F.datediff("last_date", "dod"))
    )


def _add_labels(df: DataFrame, **labels: str) -> DataFrame:
    return df.select(*(F.lit(label).alias(name) for name, label in labels.items()), "*")
