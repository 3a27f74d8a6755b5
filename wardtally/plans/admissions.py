"""Admission-level queries across the clinical tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.operators.frames import union_all
from wardtally.operators.graphs import connected_components
from wardtally.operators.joins import lookup_join
from wardtally.operators.ordered import (
    PreviousNonNull,
    RunningTotal,
    add_window_measures,
)
from wardtally.operators.temporal import as_of_join
from wardtally.plans.lab_results import lab_value
from wardtally.sources.tables import read_table

NO_SERVICE = "unassigned"


def admission_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the five clinical tables in one row per admission.

    The tables are unioned and aggregated to avoid join fan-out. A ``subjects`` count above one
    means the admission is recorded under conflicting subject IDs.
    """

    def read_admission_rows(table: str, *exprs: str) -> DataFrame:
        df = read_table(spark, data_dir, table).where("hadm_id IS NOT NULL")
        return df.selectExpr("hadm_id", "subject_id", *exprs)

    unioned = union_all(
        [
            read_admission_rows("diagnoses_icd", "true AS diagnoses"),
            read_admission_rows("procedures_icd", "true AS procedures"),
            read_admission_rows("labevents", "true AS lab_results", "charttime"),
            read_admission_rows("services", "true AS service_rows"),
            read_admission_rows("drgcodes", "drg_severity"),
        ]
    )
    count_columns = ["diagnoses", "procedures", "lab_results", "service_rows"]
    totals = unioned.groupBy("hadm_id").agg(
        F.min("subject_id").alias("subject_id"),
        F.count_distinct("subject_id").alias("subjects"),
        *(F.count(name).alias(name) for name in count_columns),
        F.max("drg_severity").alias("max_severity"),
        F.min("charttime").alias("first_lab_time"),
        F.max("charttime").alias("last_lab_time"),
    )
    # Computed separately: min(struct) would turn the large hash aggregate into a sort aggregate.
    first_services = (
        read_admission_rows("services", "transfertime", "curr_service")
        .where("transfertime IS NOT NULL AND curr_service IS NOT NULL")
        .groupBy("hadm_id")
        .agg(
            F.expr(
                "min(struct(transfertime, curr_service)).curr_service AS first_service"
            )
        )
    )
    return totals.join(first_services, "hadm_id", "left").select(
        "hadm_id",
        "subject_id",
        "subjects",
        *count_columns,
        "max_severity",
        "first_service",
        "first_lab_time",
        "last_lab_time",
    )


def service_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers whose ``prev_service`` does not match the admission's preceding service."""
    transfers = read_table(spark, data_dir, "services").where(
        "transfertime IS NOT NULL"
    )
    with_previous = add_window_measures(
        transfers.distinct(),
        ["hadm_id"],
        ["transfertime", "curr_service", "prev_service", "subject_id"],
        sizes_from=transfers,
        position=RunningTotal(F.lit(1)),
        before=PreviousNonNull(F.struct("curr_service")),
    )
    return with_previous.where("NOT prev_service <=> before.curr_service").selectExpr(
        "hadm_id",
        "int(position) AS position",
        "subject_id",
        "transfertime",
        "prev_service",
        "curr_service",
        "before.curr_service AS expected_service",
    )


def lab_results_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each test by the patient's service as of the time the specimen was drawn."""
    results = read_table(spark, data_dir, "labevents").select(
        "hadm_id", "charttime", "itemid", "subject_id", lab_value().alias("value")
    )
    transfers = read_table(spark, data_dir, "services").selectExpr(
        "hadm_id", "transfertime AS charttime", "curr_service AS service"
    )
    return (
        as_of_join(results, transfers, ["hadm_id"], "charttime", "service")
        .fillna({"service": NO_SERVICE})
        .groupBy("service", "itemid")
        .agg(
            F.count("*").alias("results"),
            F.count("value").alias("numeric_results"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.count_distinct("subject_id").alias("patients"),
        )
    )


def linked_patient_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subjects that are linked, directly or transitively, by shared admissions.

    Each subject of a shared admission gets an edge only to its lowest subject ID, which is enough
    to connect them all. The connected components iteration runs on this small edge set only.
    """
    diagnoses = read_table(spark, data_dir, "diagnoses_icd").where(
        "subject_id IS NOT NULL"
    )
    shared = (
        diagnoses.where("hadm_id IS NOT NULL")
        .groupBy("hadm_id")
        .agg(F.min("subject_id").alias("a"), F.max("subject_id").alias("greatest"))
        .where("a < greatest")
    )
    edges = lookup_join(diagnoses, shared, ["hadm_id"], "inner").selectExpr(
        "a", "subject_id AS b"
    )
    components = connected_components(edges).toDF("subject_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    linked_subjects = lookup_join(components, group_sizes, ["group_id"]).unionByName(
        group_sizes.withColumn("subject_id", F.col("group_id"))
    )
    subjects = diagnoses.select("subject_id").distinct()
    return subjects.join(linked_subjects, "subject_id", "left").selectExpr(
        "subject_id",
        "nvl(group_id, subject_id) AS group_id",
        "nvl(group_size, 1) AS group_size",
    )
