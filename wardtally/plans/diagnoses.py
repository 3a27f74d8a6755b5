"""Diagnosis frequency, demographic breakdowns, mortality and co-occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.functions.numbers import percent
from wardtally.operators.cooccurrence import build_baskets, item_counts, pair_counts
from wardtally.operators.joins import Lookup, lookup_join
from wardtally.operators.ranking import top_rows, top_rows_per_group
from wardtally.plans.patients import GROUP, demographic_group
from wardtally.sources.schemas import DIAGNOSIS_KEY
from wardtally.sources.tables import read_table, read_tables
from wardtally.workspace import materialize

TOP_COUNT = 10
UNKNOWN_TITLE = "Unknown"

# Minimum support: a pair must occur in at least two admissions and at least 0.1% of admissions.
MIN_SUPPORT_COUNT = 2
ADMISSIONS_PER_SUPPORT_COUNT = 1000


def deduplicate_titles(dictionary: DataFrame) -> DataFrame:
    """Return one ``title`` per diagnosis, taking the minimum so the result is deterministic."""
    return dictionary.groupBy(*DIAGNOSIS_KEY).agg(F.min("long_title").alias("title"))


def with_title(df: DataFrame, title_lookup: Lookup) -> DataFrame:
    """Add ``title`` from a :func:`deduplicate_titles` lookup, preserving the row count."""
    return title_lookup.join_to(df).fillna({"title": UNKNOWN_TITLE})


def frequency_desc_order() -> list[Column]:
    """Return the sort order for diagnosis rankings: frequency, code and version, all descending."""
    return [F.desc(name) for name in ["frequency", *DIAGNOSIS_KEY]]


def rank_by_frequency(diagnoses: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` diagnoses by row count, with their ``frequency`` and ``rank``."""
    counts = (
        _filter_coded(diagnoses)
        .groupBy(*DIAGNOSIS_KEY)
        .agg(F.count("*").alias("frequency"))
    )
    return top_rows(counts, frequency_desc_order(), limit)


def top_diagnoses_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most frequent diagnoses, with their titles and patient counts.

    Distinct patient counts are expensive, so they are computed for the top ten only.
    """
    diagnoses = read_table(spark, data_dir, "diagnoses_icd")
    patient_counts = (
        diagnoses.join(
            F.broadcast(rank_by_frequency(diagnoses, TOP_COUNT)), DIAGNOSIS_KEY
        )
        .groupBy("rank", *DIAGNOSIS_KEY, "frequency")
        .agg(F.count_distinct("subject_id").alias("patients"))
    )
    with_titles = _join_titles(patient_counts, spark, data_dir)
    return with_titles.select("rank", *DIAGNOSIS_KEY, "frequency", "title", "patients")


def top_diagnoses_of_deceased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most frequent diagnosis titles among deceased patients.

    A diagnosis counts once per matching dictionary row, as in a plain join. Both sides are
    pre-aggregated and their counts multiplied, which avoids the row-level join.
    """
    tables = read_tables(
        spark, data_dir, "patients", "diagnoses_icd", "d_icd_diagnoses"
    )
    return rank_titles_of_deceased(*tables.values())


def rank_titles_of_deceased(
    patients: DataFrame, diagnoses: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Compute :func:`top_diagnoses_of_deceased` from the given DataFrames."""
    deceased = patients.where("dod IS NOT NULL").select("subject_id")
    diagnosis_counts = (
        lookup_join(
            _filter_coded(diagnoses), deceased.distinct(), ["subject_id"], "left_semi"
        )
        .groupBy(*DIAGNOSIS_KEY)
        .agg(F.count("*").alias("records"))
    )
    dictionary_counts = (
        dictionary.where("long_title IS NOT NULL")
        .groupBy(*DIAGNOSIS_KEY, "long_title")
        .agg(F.count("*").alias("listings"))
    )
    title_counts = (
        diagnosis_counts.join(dictionary_counts, DIAGNOSIS_KEY)
        .groupBy("long_title")
        .agg(F.expr("sum(records * listings) AS frequency"))
    )
    top = top_rows(title_counts, [F.desc("frequency"), "long_title"], TOP_COUNT)
    return top.select("rank", "long_title", "frequency")


def top_diagnoses_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most frequent diagnoses within each gender and age band.

    A subject with conflicting rows belongs to each of their groups. Diagnoses are aggregated per
    set of groups first, so only the counts are exploded, not the individual diagnosis rows.
    """
    group_key = F.concat_ws("/", *demographic_group())
    subject_groups = (
        read_table(spark, data_dir, "patients")
        .groupBy("subject_id")
        .agg(F.concat_ws(",", F.sort_array(F.collect_set(group_key))).alias("groups"))
    )
    counts = (
        lookup_join(
            _read_coded_diagnoses(spark, data_dir),
            subject_groups,
            ["subject_id"],
            "inner",
        )
        .groupBy("groups", *DIAGNOSIS_KEY)
        .agg(F.count("*").alias("n"))
        .withColumn("group", F.explode(F.split("groups", ",")))
        .withColumns(
            {name: F.split("group", "/")[index] for index, name in enumerate(GROUP)}
        )
        .groupBy(*GROUP, *DIAGNOSIS_KEY)
        .agg(F.sum("n").alias("frequency"))
    )
    top = top_rows_per_group(counts, GROUP, frequency_desc_order(), TOP_COUNT)
    return _join_titles(top, spark, data_dir).select(
        *GROUP, "rank", *DIAGNOSIS_KEY, "frequency", "title"
    )


def mortality_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mortality rates of patients with and without each diagnosis."""
    population = materialize(
        read_table(spark, data_dir, "patients")
        .groupBy("subject_id")
        .agg(F.expr("bool_or(dod IS NOT NULL) AS died"))
    )
    total_patients, total_deaths = population.agg(
        F.count("*"), F.count_if("died")
    ).first()
    # Deduplicate before the join, so even a placeholder subject has only one row per diagnosis.
    counts = (
        _read_coded_diagnoses(spark, data_dir)
        .select("subject_id", *DIAGNOSIS_KEY)
        .distinct()
        .join(population, "subject_id")
        .groupBy(*DIAGNOSIS_KEY)
        .agg(F.count("*").alias("patients"), F.count_if("died").alias("deceased"))
    )
    patients = F.col("patients")
    deceased = F.col("deceased")
    baseline_rate = F.try_divide(total_deaths - deceased, total_patients - patients)
    return _join_titles(counts, spark, data_dir).select(
        *DIAGNOSIS_KEY,
        "title",
        "patients",
        "deceased",
        percent(deceased, patients).alias("mortality_pct"),
        F.try_divide(deceased / patients, baseline_rate).alias("relative_risk"),
    )


def diagnosis_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find diagnoses that often co-occur in an admission; lift over 1 means more than by chance.

    Diagnoses below the minimum support cannot be in a frequent pair and are pruned. At most 1,000
    times the average number of rows per admission remain, regardless of table size.
    """
    diagnoses = _read_coded_diagnoses(spark, data_dir).where("hadm_id IS NOT NULL")
    admission_count = diagnoses.select("hadm_id").distinct().count()
    min_support = max(
        MIN_SUPPORT_COUNT, -(-admission_count // ADMISSIONS_PER_SUPPORT_COUNT)
    )
    frequent_items = Lookup(
        diagnoses.groupBy(*DIAGNOSIS_KEY)
        .count()
        .where(F.col("count") >= min_support)
        .select(*DIAGNOSIS_KEY, F.monotonically_increasing_id().alias("item")),
        DIAGNOSIS_KEY,
    )
    baskets = build_baskets(frequent_items.join_to(diagnoses, "inner"), "hadm_id")
    item_details = frequent_items.rows.join(item_counts(baskets), "item").select(
        "item", F.struct(*DIAGNOSIS_KEY, F.col("n").alias("admissions"))
    )
    pairs = pair_counts(baskets, min_support)
    for side in "ab":
        pairs = pairs.join(item_details.toDF(f"item_{side}", side), f"item_{side}")
    return pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "n").selectExpr(
        "a.icd_code AS code_a",
        "a.icd_version AS version_a",
        "b.icd_code AS code_b",
        "b.icd_version AS version_b",
        "n AS admissions",
        "a.admissions AS admissions_a",
        "b.admissions AS admissions_b",
        f"double(n) * {admission_count} / (double(a.admissions) * b.admissions) AS lift",
    )


def _read_coded_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _filter_coded(read_table(spark, data_dir, "diagnoses_icd"))


def _filter_coded(diagnoses: DataFrame) -> DataFrame:
    return diagnoses.where("icd_code IS NOT NULL AND icd_version IS NOT NULL")


def _join_titles(counts: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """Join titles to rows that are already aggregated by diagnosis and so have no hot keys."""
    titles = deduplicate_titles(read_table(spark, data_dir, "d_icd_diagnoses"))
    return counts.join(titles, DIAGNOSIS_KEY, "left").fillna({"title": UNKNOWN_TITLE})
