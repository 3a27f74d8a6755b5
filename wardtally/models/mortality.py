"""Patient mortality risk model based on age, gender and diagnosis history."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.operators.comparison import probability_of_superiority
from wardtally.operators.frames import union_all
from wardtally.plans.patients import burden_by_subject, plausible_age
from wardtally.sources.schemas import DIAGNOSIS_KEY
from wardtally.sources.sinks import write_table
from wardtally.sources.tables import read_table
from wardtally.workspace import materialize, scratch_folder, run_concurrently

log = logging.getLogger(__name__)

FOLDS = 5
# The maximum sparse vector size: effectively uncapped, so every diagnosis gets a coefficient.
_MAX_VOCAB_SIZE = 2**31 - 1
# L2 penalty as a Gaussian prior: coefficients are expected within about 1 / sqrt(10) of zero.
PRIOR_PRECISION = 10.0

# Features are roughly unit scale, so a single regularisation strength suits them all.
BASE_FEATURES = {
    "age": "nvl((age - 60) / 15, 0)",
    "age_unknown": "age IS NULL",
    "male": "male <=> true",
    "has_diagnoses": "if(total_diagnoses IS NULL, 0, 3)",
    "diagnoses": "log1p(nvl(total_diagnoses, 0))",
    "visits": "log1p(nvl(total_visits, 0))",
}
SCORE_COLUMNS = ["subject_id", "fold", "is_deceased"]


def mortality_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute an out-of-fold mortality risk score for every patient.

    Patients are split into five folds by id. Each fold is scored by a logistic regression fitted
    on the other four, with a coefficient for every diagnosis, however rare. Writes the
    ``mortality_risk`` and ``mortality_risk_auc`` tables.
    """
    output_dir = output_dir or scratch_folder(spark)
    patients = read_table(spark, data_dir, "patients")
    examples = materialize(
        _build_training_examples(patients, read_table(spark, data_dir, "diagnoses_icd"))
    )
    fold_counts = (
        examples.groupBy("fold").agg(F.count("*"), F.count_if("is_deceased")).collect()
    )

    def fit_and_score(fold: int) -> DataFrame:
        train_size = sum(size for fold_id, size, _ in fold_counts if fold_id != fold)
        train_deaths = sum(
            deaths for fold_id, _, deaths in fold_counts if fold_id != fold
        )
        return _score_fold(examples, fold, train_size, train_deaths)

    predictions = union_all(
        run_concurrently(spark, (partial(fit_and_score, fold) for fold in range(FOLDS)))
    )
    scores = write_table(predictions, f"{output_dir}/mortality_risk")
    auc_row = write_table(
        area_under_roc(scores), f"{output_dir}/mortality_risk_auc"
    ).first()
    log.info("Out-of-sample area under the ROC curve: %s", auc_row.auc)
    return scores


def area_under_roc(scores: DataFrame) -> DataFrame:
    """Return one row with the exact ``auc`` of ``risk``; null unless both classes are present."""
    value_counts = scores.groupBy(
        F.lit("risk").alias("score"), F.col("risk").alias("value")
    ).agg(
        F.expr("count_if(is_deceased) AS a"), F.expr("count_if(NOT is_deceased) AS b")
    )
    return probability_of_superiority(value_counts, ["score"]).agg(
        F.max("chance").alias("auc")
    )


def _build_training_examples(patients: DataFrame, diagnoses: DataFrame) -> DataFrame:
    demographics = patients.groupBy("subject_id").agg(
        F.expr("bool_or(dod IS NOT NULL) AS is_deceased"),
        F.max(plausible_age()).alias("age"),
        F.expr("bool_or(trim(gender) IN ('M', 'm')) AS male"),
    )
    codes = (
        diagnoses.dropna(subset=DIAGNOSIS_KEY)
        .groupBy("subject_id")
        .agg(F.collect_set(F.concat_ws("/", *DIAGNOSIS_KEY)).alias("codes"))
    )
    joined = materialize(
        demographics.join(burden_by_subject(diagnoses), "subject_id", "left")
        .join(codes, "subject_id", "left")
        .withColumn("fold", F.pmod("subject_id", F.lit(FOLDS)).cast("int"))
        .selectExpr(
            *SCORE_COLUMNS,
            "nvl(codes, array()) AS codes",
            *(f"{sql} AS {name}" for name, sql in BASE_FEATURES.items()),
        )
    )
    vectorizer = CountVectorizer(
        vocabSize=_MAX_VOCAB_SIZE, inputCol="codes", outputCol="coded"
    ).fit(joined)
    assembler = VectorAssembler(
        inputCols=[*BASE_FEATURES, "coded"], outputCol="features"
    )
    return assembler.transform(vectorizer.transform(joined)).select(
        *SCORE_COLUMNS, "features"
    )


def _score_fold(
    examples: DataFrame, fold: int, train_size: int, train_deaths: int
) -> DataFrame:
    """Score a held-out fold, given the patient and death counts of the training folds."""
    held_out = examples.where(F.col("fold") == fold)
    if train_deaths in (0, train_size):
        return held_out.select(
            *SCORE_COLUMNS, F.lit((train_deaths + 1) / (train_size + 2)).alias("risk")
        )
    training = examples.where(F.col("fold") != fold)
    regression = LogisticRegression(
        regParam=PRIOR_PRECISION / train_size, standardization=False, tol=1e-3
    )
    model = regression.fit(
        training.selectExpr("features", "double(is_deceased) AS label")
    )
    return model.transform(held_out).select(
        *SCORE_COLUMNS, vector_to_array("probability")[1].alias("risk")
    )
