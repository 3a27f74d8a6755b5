"""Distributions of lab values, their drift over time and correlations between tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.operators import distribution
from wardtally.operators.comparison import ks_distance
from wardtally.operators.cooccurrence import build_max_value_baskets, pair_correlations
from wardtally.operators.hot_keys import find_hot_keys
from wardtally.operators.joins import lookup_join
from wardtally.operators.ranking import top_rows_per_group
from wardtally.plans.lab_results import filter_numeric_results
from wardtally.sources.tables import read_table, read_tables

TOP_LABELS = 5
UNKNOWN_UNIT = "unknown"
MIN_SHARED_SPECIMENS = 30

PERCENTS = (1, 25, 50, 75, 99)
# An approximate quantile's rank error is at most the number of results divided by this value.
QUANTILE_ACCURACY = 5000


def values_by_label(results: DataFrame, lab_items: DataFrame) -> DataFrame:
    """Return the weighted numeric values per label, pooling tests that share a label."""
    labels = lab_items.where("label IS NOT NULL").select("itemid", "label")
    labelled = lookup_join(filter_numeric_results(results), labels, ["itemid"], "inner")
    return distribution.weighted_values(labelled, ["label"], "value")


def filter_top_labels(values: DataFrame) -> DataFrame:
    """Filter the output of :func:`values_by_label` to the five labels with the most results."""
    label_counts = values.groupBy("label").agg(F.sum("weight").alias("n"))
    top = label_counts.orderBy(F.desc("n"), "label").take(TOP_LABELS)
    return values.where(F.col("label").isin([row.label for row in top]))


def letter_value_table(ranked_values: DataFrame) -> DataFrame:
    """Compute :func:`lab_letter_values` from each label's ranked values."""
    levels = distribution.letter_values(ranked_values, ["label"])
    return levels.withColumnRenamed("n", "results").withColumns(
        {"log_lower": F.log10("lower_value"), "log_upper": F.log10("upper_value")}
    )


def lab_letter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute letter values (exact tail quantiles) for the five most frequent tests.

    The tests' ranges differ by orders of magnitude, so the bounds are also given on a log10 scale.
    """
    results, lab_items = read_tables(
        spark, data_dir, "labevents", "d_labitems"
    ).values()
    values = filter_top_labels(values_by_label(results, lab_items))
    return letter_value_table(distribution.add_cumulative_weights(values, ["label"]))


def lab_outlying_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the results beyond the outermost letter values of the five most frequent tests."""
    results, lab_items = read_tables(
        spark, data_dir, "labevents", "d_labitems"
    ).values()
    outermost = F.max_by(F.struct("lower_value", "upper_value"), "level").alias(
        "bounds"
    )
    # Small enough to broadcast: one row for each of the five labels.
    bounds = lab_letter_values(spark, data_dir).groupBy("label").agg(outermost)
    item_bounds = lab_items.join(F.broadcast(bounds), "label").select(
        "itemid", "label", "bounds.*"
    )
    return (
        lookup_join(
            filter_numeric_results(results),
            item_bounds,
            ["itemid"],
            "inner",
            sizes_from=results,
        )
        .where("value NOT BETWEEN lower_value AND upper_value")
        .selectExpr(
            *("labevent_id", "subject_id", "itemid", "charttime", "label", "value"),
            "if(value < lower_value, 'low', 'high') AS side",
            "if(value < lower_value, lower_value, upper_value) AS bound",
        )
    )


def lab_summary_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per test and reported unit, to expose tests with mixed units."""
    keys = ["itemid", "unit"]
    unit = F.coalesce("valueuom", F.lit(UNKNOWN_UNIT))
    results = filter_numeric_results(
        read_table(spark, data_dir, "labevents")
    ).withColumn("unit", unit)
    values = distribution.weighted_values(results, keys, "value")
    unit_counts = values.groupBy(*keys).agg(F.sum("weight").alias("n"))
    main_units = top_rows_per_group(
        unit_counts, ["itemid"], [F.desc("n"), "unit"], 1
    ).drop("n")
    return (
        distribution.describe(distribution.add_cumulative_weights(values, keys), keys)
        .join(main_units, keys, "left")
        .withColumnRenamed("n", "results")
        .withColumn("is_main_unit", F.col("rank").isNotNull())
        .drop("rank")
    )


def lab_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each test's year-over-year drift as a Kolmogorov-Smirnov distance (0 to 1)."""
    yearly_counts = (
        filter_numeric_results(read_table(spark, data_dir, "labevents"))
        .where("charttime IS NOT NULL")
        .groupBy("itemid", F.year("charttime").alias("charted"), "value")
        .agg(F.count("*").alias("n"))
    )
    # Each year is the first sample in its own comparison and the second in the next year's.
    stack_expr = "stack(2, charted, n, 0L, charted + 1, 0L, n) AS (year, a, b)"
    samples = (
        yearly_counts.selectExpr("itemid", "value", stack_expr)
        .groupBy("itemid", "year", "value")
        .agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    )
    distances = ks_distance(samples, ["itemid", "year"])
    return distances.withColumnsRenamed(
        {"a_total": "results", "b_total": "previous_results"}
    )


def approx_lab_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each test's quartiles and extreme percentiles from mergeable sketches."""
    probabilities = [percent / 100 for percent in PERCENTS]
    estimates = (
        filter_numeric_results(read_table(spark, data_dir, "labevents"))
        .groupBy("itemid")
        .agg(
            F.count("*").alias("results"),
            F.percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "value"
            ),
        )
        .withColumn("percent", F.lit(list(PERCENTS)))
    )
    quantiles = estimates.select(
        "itemid", "results", F.inline(F.arrays_zip("percent", "value"))
    )
    return quantiles.select("itemid", "percent", "results", "value")


def lab_test_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each pair of tests that share at least 30 specimens.

    The maximum value per test and specimen is used, so resent results have no effect.
    """
    results = read_table(spark, data_dir, "labevents")
    frequent_items = (
        results.groupBy("itemid").count().where(F.col("count") >= MIN_SHARED_SPECIMENS)
    )
    values = lookup_join(
        filter_numeric_results(results), frequent_items, ["itemid"], "left_semi"
    )
    hot_keys = find_hot_keys(results, ["specimen_id"])
    baskets = build_max_value_baskets(
        values.withColumnRenamed("itemid", "item"), "specimen_id", hot_keys
    )
    pairs = pair_correlations(baskets, MIN_SHARED_SPECIMENS)
    return pairs.toDF("itemid_a", "itemid_b", "specimens", "pearson")
