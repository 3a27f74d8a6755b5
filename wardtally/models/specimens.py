"""Lab value imputation and anomaly scoring from correlated results within a specimen.

Both queries use a one-factor model. Each result is robustly standardised per test and modelled as
``loading * factor + noise``, where the latent factor is the patient's condition at collection time,
shared by the whole specimen. A test's loading gives the strength and sign of its association with
the factor. With three parameters per test, scoring a specimen needs only sums over its own results.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardtally.operators.cooccurrence import build_baskets, pair_correlations
from wardtally.operators.distribution import describe_column
from wardtally.operators.joins import Lookup
from wardtally.operators.outliers import SIGMAS
from wardtally.plans.lab_results import lab_value
from wardtally.sources.tables import read_table
from wardtally.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TEST_KEY = ["half", "itemid"]
# The interquartile range of a normal distribution in standard deviations.
NORMAL_IQR = 1.349
MIN_SPECIMENS = 10
# Shrinkage prior, equivalent to this many extra specimens with zero correlation.
PRIOR_SPECIMENS = 5.0
MAX_LOADING = 0.95
FITTING_STEPS = 300


def lab_value_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each test result from the other results of the same specimen.

    Estimates impute missing and invalid values, and can be compared with observed values to assess
    accuracy. Specimens are split into two halves, each scored by the model fitted on the other.
    """
    results = _aggregate_specimen_results(spark, data_dir)
    fitted = _fit_factor_model(results)
    # A test with no value in the other half has no training data and is estimated as 0.
    test_keys = (
        fitted.select("itemid").distinct().withColumn("half", F.explode(F.lit([0, 1])))
    )
    models = test_keys.join(_swap_halves(fitted), TEST_KEY, "left").fillna(
        0.0, ["centre", "loading"]
    )
    scored = _add_precision_weights(Lookup(models, TEST_KEY).join_to(results, "inner"))

    # Window partitions have one row per test of a specimen; zero-loading tests each get their own.
    zero_loading_key = F.when(F.col("loading") == 0, F.col("itemid"))
    specimen_window = Window.partitionBy("specimen_id", zero_loading_key)
    evidence, precision = (
        F.sum(c).over(specimen_window) - F.col(c) for c in ("evidence", "precision")
    )
    factor_score = evidence / (1 + precision)
    estimate = F.col("centre") + F.expr("nvl(scale, 0) * loading") * factor_score
    return scored.select(
        "specimen_id", "itemid", "observed", estimate.alias("estimate")
    )


def specimen_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each specimen.

    Univariate outliers are counted in ``single_outliers`` and excluded. ``misfit`` is the sum of
    squared residuals of the remaining values at the best-fitting factor score, scaled by each
    test's noise variance. ``score`` converts it to a standard normal scale, so specimens with
    different numbers of ``tests`` are comparable. A specimen ``is_unusual`` if its score exceeds 3
    with no univariate outliers, as happens when results from two tubes are mixed up.

    Returns one row per specimen. ``unscaled`` counts numeric values whose test has too few results
    or too little variation to estimate a scale. Specimens that cannot be scored get a null score
    and a ``reason``.
    """
    results = _aggregate_specimen_results(spark, data_dir)
    models = _swap_halves(_fit_factor_model(results)).where("scale IS NOT NULL")
    scored = _add_precision_weights(Lookup(models, TEST_KEY).join_to(results))
    explained = "nvl(try_divide(pow(sum(evidence), 2), sum(precision)), 0)"
    specimens = scored.groupBy("specimen_id").agg(
        F.expr("count(z) AS tests"),
        F.expr("count(observed + scale) - count(z) AS single_outliers"),
        F.expr("count(observed) - count(observed + scale) AS unscaled"),
        F.expr(
            f"if(count(z) = 0, NULL, greatest(sum(z * z / noise) - {explained}, 0)) AS misfit"
        ),
        # Estimating the factor costs one degree of freedom, unless all loadings are zero.
        F.expr("count(z) - int(sum(precision) > 0) AS freedom"),
    )
    # The misfit is roughly chi-squared, so its cube root is roughly normal (Wilson-Hilferty, 1931).
    dof = F.expr("if(tests >= 2, freedom, NULL)")
    variance = 2 / (9 * dof)
    score = (F.cbrt(F.col("misfit") / dof) - 1 + variance) / F.sqrt(variance)
    reason = """
        CASE WHEN tests + single_outliers + unscaled < 2 THEN 'fewer than two numeric values'
             WHEN tests + single_outliers < 2 THEN 'its tests have no scale'
             WHEN tests < 2 THEN 'its values are outliers by themselves' END"""
    return (
        specimens.withColumn("score", score)
        .withColumn(
            "is_unusual", F.expr(f"(score > {SIGMAS} AND single_outliers = 0) IS TRUE")
        )
        .withColumn("reason", F.expr(reason))
        .drop("freedom")
    )


def _aggregate_specimen_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum numeric value, if any, per specimen and test as ``observed``."""
    return materialize(
        read_table(spark, data_dir, "labevents")
        .select("specimen_id", "itemid", lab_value().alias("value"))
        .groupBy("specimen_id", "itemid")
        .agg(F.max("value").alias("observed"))
        .withColumn("half", F.expr("int(xxhash64(specimen_id) & 1)"))
    )


def _standardised_value() -> Column:
    """Return the robust z-score, or null for outliers (mostly errors or unit mismatches)."""
    z = F.expr("(observed - centre) / scale")
    return F.when(F.abs(z) <= SIGMAS, z)


def _add_precision_weights(results: DataFrame) -> DataFrame:
    """Add each result's ``evidence`` and ``precision`` terms for its specimen's factor score."""
    scaled = results.withColumns(
        {"z": _standardised_value(), "noise": F.expr("1 - loading * loading")}
    )
    return scaled.selectExpr(
        "*",
        "nvl(loading * z / noise, 0) AS evidence",
        "if(z IS NULL, 0, loading * loading / noise) AS precision",
    )


def _swap_halves(models: DataFrame) -> DataFrame:
    return models.withColumn("half", 1 - F.col("half"))


def _fit_factor_model(results: DataFrame) -> DataFrame:
    """Fit each test's ``centre``, ``scale`` and ``loading`` on each ``half`` of the specimens."""
    observed = results.where("observed IS NOT NULL")
    scale_sql = (
        f"if(n >= {MIN_SPECIMENS} AND q1 < q3, (q3 - q1) / {NORMAL_IQR}, NULL) AS scale"
    )
    stats = describe_column(observed, TEST_KEY, "observed")
    scales = Lookup(
        stats.selectExpr(*TEST_KEY, "median AS centre", scale_sql), TEST_KEY
    )
    # A test gets a different item id in each half, so one pass serves both models.
    entries = scales.join_to(observed, "inner").select(
        "specimen_id",
        F.xxhash64(*TEST_KEY).alias("item"),
        _standardised_value().alias("value"),
    )
    baskets = build_baskets(entries.where("value IS NOT NULL"), "specimen_id", "value")
    pairs = pair_correlations(baskets, MIN_SPECIMENS)
    items = scales.rows.withColumn("item", F.xxhash64(*TEST_KEY))
    # Each task receives one correlation per pair of co-occurring tests, and no patient-level data.
    loadings = (
        pairs.where("pearson IS NOT NULL")
        .join(items.selectExpr("item AS item_a", "half"), "item_a")
        .groupBy("half")
        .applyInArrow(fit_loadings, "item bigint, loading double")
    )
    return materialize(
        items.join(loadings, "item", "left").drop("item").fillna(0.0, "loading")
    )


def fit_loadings(pairs: pa.Table) -> pa.Table:
    """Fit loadings whose products best approximate the correlations, weighted by specimen count."""
    a = pairs["item_a"].to_numpy()
    b = pairs["item_b"].to_numpy()
    items, test_idx = np.unique(np.concatenate([a, b]), return_inverse=True)
    paired_idx = np.roll(test_idx, len(a))
    weight, correlation = (
        np.tile(pairs[name].to_numpy(), 2) for name in ("n", "pearson")
    )

    def sum_by_test(terms: np.ndarray) -> np.ndarray:
        return np.bincount(test_idx, weight * terms)

    # Least squares alone can converge with a whole panel's signs flipped, so resolve signs first.
    direction = np.random.default_rng(0).normal(size=len(items))
    l1_norm = sum_by_test(np.abs(correlation)) + np.finfo(float).tiny
    for _ in range(FITTING_STEPS):
        direction = (
            direction + sum_by_test(correlation * direction[paired_idx]) / l1_norm
        ) / 2

    loading = np.sign(direction) / 2
    for _ in range(FITTING_STEPS):
        estimate = sum_by_test(correlation * loading[paired_idx])
        estimate /= sum_by_test(loading[paired_idx] ** 2) + PRIOR_SPECIMENS
        loading = np.clip((loading + estimate) / 2, -MAX_LOADING, MAX_LOADING)
    return pa.table({"item": items, "loading": loading})
