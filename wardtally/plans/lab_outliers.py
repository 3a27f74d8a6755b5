"""Detect lab results more than three standard deviations from their expected value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.operators.distribution import weighted_values
from wardtally.operators.frames import alias_columns
from wardtally.operators.joins import Lookup, lookup_join
from wardtally.operators.ordered import PreviousNonNull, add_window_measures
from wardtally.operators.outliers import exceeds_sigmas, moments, outliers, sigma_clip
from wardtally.plans.lab_results import filter_numeric_results
from wardtally.sources.tables import read_table, read_tables

POTASSIUM = "Potassium"


def matches_analyte(analyte: str) -> Column:
    """Check whether ``label`` contains the analyte's name, ignoring case."""
    return F.lower("label").contains(analyte.lower())


def analyte_outliers(
    results: DataFrame, lab_items: DataFrame, analyte: str
) -> DataFrame:
    """Find outliers in the pooled results of an analyte's tests. Only matching rows are parsed."""
    analyte_items = lab_items.where(matches_analyte(analyte)).select("itemid", "label")
    pooled = filter_numeric_results(
        lookup_join(results, analyte_items, ["itemid"], "inner")
    )
    baseline = pooled.agg(*moments()).first()
    stat_columns = {
        name: F.lit(baseline[name]).cast("double") for name in ("mean", "stddev")
    }
    outliers_df = outliers(pooled.withColumns(stat_columns))
    return outliers_df.select(
        "labevent_id", "subject_id", "itemid", "label", "value", "side"
    )


def potassium_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the potassium results that are more than three standard deviations from their mean."""
    results, lab_items = read_tables(
        spark, data_dir, "labevents", "d_labitems"
    ).values()
    return analyte_outliers(results, lab_items, POTASSIUM)


def lab_outliers_by_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the low outliers, high outliers and affected patients for each test."""
    results = filter_numeric_results(read_table(spark, data_dir, "labevents"))
    baseline = Lookup(results.groupBy("itemid").agg(*moments()), ["itemid"])
    aggs = {
        "low_outliers": F.expr("count_if(side = 'low')"),
        "high_outliers": F.expr("count_if(side = 'high')"),
        "patients_affected": F.count_distinct("subject_id"),
    }
    counts = (
        outliers(baseline.join_to(results, "inner"))
        .groupBy("itemid")
        .agg(*alias_columns(**aggs))
    )
    labels = read_table(spark, data_dir, "d_labitems")
    return (
        baseline.rows.join(counts, "itemid", "left")
        .join(labels, "itemid", "left")
        .selectExpr("itemid", "label", "n AS results", "mean", "stddev", *aggs)
        .fillna(0, list(aggs))
    )


def lab_sigma_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply iterative sigma clipping per test, so extreme outliers cannot mask smaller ones."""
    results = filter_numeric_results(read_table(spark, data_dir, "labevents"))
    values = weighted_values(results, ["itemid"], "value")
    result_counts = values.groupBy("itemid").agg(F.sum("weight").alias("results"))
    clipped = sigma_clip(values, ["itemid"]).withColumnRenamed("passes", "rounds")
    return result_counts.join(clipped, "itemid")


def lab_delta_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag results that differ implausibly from the patient's previous result for the same test.

    A delta is implausible if it exceeds three standard deviations of the test's values. This often
    indicates a specimen mix-up.
    """
    timestamped = read_table(spark, data_dir, "labevents").where(
        "charttime IS NOT NULL"
    )
    columns = ["labevent_id", "subject_id", "itemid", "charttime", "value"]
    results = filter_numeric_results(timestamped).select(*columns)
    with_previous = add_window_measures(
        results,
        ["subject_id", "itemid"],
        ["charttime", "labevent_id", "value"],
        sizes_from=timestamped,
        previous=PreviousNonNull(F.struct("charttime", "value")),
    )
    return (
        lookup_join(
            with_previous,
            results.groupBy("itemid").agg(*moments()),
            ["itemid"],
            "inner",
        )
        .where(exceeds_sigmas(F.expr("value - previous.value")))
        .selectExpr(
            *columns,
            "previous.charttime AS previous_charttime",
            "previous.value AS previous_value",
        )
    )
