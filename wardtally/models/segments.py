"""K-means segmentation of patients by age and healthcare utilisation."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.plans.patients import burden_by_subject, plausible_age
from wardtally.sources.tables import read_table
from wardtally.workspace import materialize, run_concurrently

NUM_SEGMENTS = 5
NUM_INITIALIZATIONS = 4
FEATURE_COLUMNS = ["age", "diagnoses", "visits"]
# Log-transform counts so the few patients with very many diagnoses do not form their own cluster.
FEATURE_EXPRESSIONS = ["double(age)", "log1p(diagnoses)", "log1p(visits)"]


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the patients with a plausible age into five segments by age, diagnoses and visits.

    The features are small integers, so k-means runs on their few distinct combinations, weighted
    by patient count. This keeps iterations cheap regardless of the number of patients.
    """
    ages = (
        read_table(spark, data_dir, "patients")
        .groupBy("subject_id")
        .agg(F.max(plausible_age()).alias("age"))
        .where("age IS NOT NULL")
    )
    burden = burden_by_subject(read_table(spark, data_dir, "diagnoses_icd"))
    joined = ages.join(burden, "subject_id", "left").toDF(
        "subject_id", *FEATURE_COLUMNS
    )
    subjects = materialize(joined.fillna(0, ["diagnoses", "visits"]))

    features = _standardise_features(subjects)
    points = materialize(
        subjects.groupBy(*FEATURE_COLUMNS).count().withColumn("features", features)
    )
    num_segments = min(NUM_SEGMENTS, points.count())
    if num_segments < 2:
        return subjects.withColumn("segment", F.lit(0))

    models = run_concurrently(
        spark,
        (
            partial(_fit_kmeans, points, num_segments, seed)
            for seed in range(NUM_INITIALIZATIONS)
        ),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(subjects.withColumn("features", features)).drop(
        "features"
    )


def _standardise_features(subjects: DataFrame) -> Column:
    """Return a vector of features scaled to zero mean and unit variance; constant ones become 0."""
    feature_stats = subjects.selectExpr(
        *(
            f"struct(avg({x}), if(min({x}) < max({x}), stddev_pop({x}), NULL))"
            for x in FEATURE_EXPRESSIONS
        )
    ).first()
    scaled = [
        (F.expr(feature_expr) - mean) / stddev if stddev else F.lit(0.0)
        for feature_expr, (mean, stddev) in zip(FEATURE_EXPRESSIONS, feature_stats)
    ]
    return array_to_vector(F.array(*scaled))


def _fit_kmeans(points: DataFrame, segments: int, seed: int) -> KMeansModel:
    # The default initMode ignores weights and favours outliers, such as a placeholder subject.
    kmeans = KMeans(
        k=segments, initMode="random", seed=seed, weightCol="count", tol=0.01
    )
    return kmeans.setPredictionCol("segment").fit(points)
