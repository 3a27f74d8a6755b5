"""End-to-end lab analysis job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.operators.distribution import describe, add_cumulative_weights
from wardtally.operators.frames import create_local_df
from wardtally.operators.outliers import outliers
from wardtally.plans.lab_distributions import (
    letter_value_table,
    filter_top_labels,
    values_by_label,
)
from wardtally.plans.lab_outliers import POTASSIUM, matches_analyte
from wardtally.sources.sinks import write_note, write_tables
from wardtally.sources.tables import read_tables
from wardtally.workspace import materialize, scratch_folder

log = logging.getLogger(__name__)

POOL_KEYS = ["scope", "label"]
NOTE_TEMPLATE = (
    "Potassium results: {}\nOver three standard deviations from the mean: {}\n"
)


def lab_anomaly_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise the five most frequent lab tests and potassium, and count their outliers.

    Writes the tables ``lab_letter_values`` and ``lab_pools`` and the summary ``potassium.txt``.
    Lab results are scanned once; all outputs are derived from their value counts.
    """
    output_dir = output_dir or scratch_folder(spark)
    value_counts = values_by_label(
        *read_tables(spark, data_dir, "labevents", "d_labitems").values()
    )
    distribution = materialize(
        add_cumulative_weights(_build_pools(value_counts), POOL_KEYS)
    )
    pool_stats = write_tables(
        spark,
        output_dir,
        {
            "lab_pools": lambda: _summarise_pools(distribution),
            "lab_letter_values": lambda: letter_value_table(
                distribution.where("scope = 'top'")
            ),
        },
    )["lab_pools"]

    potassium_row = (
        pool_stats.where("scope = 'match'").select("results", "outliers").first()
    )
    result_count, outlier_count = potassium_row or (0, 0)
    write_note(
        spark,
        NOTE_TEMPLATE.format(result_count, outlier_count),
        f"{output_dir}/potassium.txt",
    )
    log.info("%s: %d results, %d outliers", POTASSIUM, result_count, outlier_count)
    return pool_stats


def _build_pools(value_counts: DataFrame) -> DataFrame:
    potassium_counts = (
        value_counts.where(matches_analyte(POTASSIUM))
        .groupBy("value")
        .agg(F.sum("weight").alias("weight"))
        .withColumns({"scope": F.lit("match"), "label": F.lit(POTASSIUM)})
    )
    return (
        filter_top_labels(value_counts)
        .withColumn("scope", F.lit("top"))
        .unionByName(potassium_counts)
    )


def _summarise_pools(distribution: DataFrame) -> DataFrame:
    # Safe to collect to the driver: there are at most six pools.
    stats = describe(distribution, POOL_KEYS)
    summary = create_local_df(distribution.sparkSession, stats.collect(), stats.schema)
    outlier_values = outliers(
        distribution.select(*POOL_KEYS, "value", "weight").join(
            F.broadcast(summary), POOL_KEYS
        )
    )
    outlier_counts = outlier_values.groupBy(*POOL_KEYS).agg(
        F.sum("weight").alias("found")
    )
    return summary.join(F.broadcast(outlier_counts), POOL_KEYS, "left").selectExpr(
        *POOL_KEYS,
        "n AS results",
        "mean",
        "stddev",
        "median",
        "nvl(found, 0) AS outliers",
    )
