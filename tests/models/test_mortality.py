"""The mortality risk model learns from diagnoses without label leakage from the held-out fold."""

import random
from datetime import date

import pandas as pd
import pytest

from tests.support import assert_rows_equal, create_data_dir, run_duckdb_sql
from wardtally.models.mortality import mortality_risk_model

DEATH_DATE = date(2150, 1, 1)


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def get_risk_scores(spark, data_dir, output_dir=None):
    scored = mortality_risk_model(spark, data_dir, output_dir)
    return scored.toArrow().to_pandas().set_index("subject_id").sort_index()


def test_held_out_auc_beats_age_baseline(spark, sample_dir, tmp_path):
    scored = get_risk_scores(spark, sample_dir, str(tmp_path))
    patients = pd.read_parquet(f"{sample_dir}/patients.parquet")
    ages = patients.groupby("subject_id")["anchor_age"].max().fillna(float("-inf"))
    auc = compute_roc_auc(scored.is_deceased, scored.risk)

    assert auc >= compute_roc_auc(scored.is_deceased, ages) + 0.04
    assert scored.risk.mean() == pytest.approx(scored.is_deceased.mean(), abs=0.03)
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/mortality_risk_auc"), [(auc,)])


def test_learns_high_risk_diagnosis_without_label_leakage(spark, tmp_path):
    rng = random.Random(9)
    high_risk = {subject: rng.random() < 0.4 for subject in range(300)}
    diagnoses = [
        (s, s, 1, "GRAVE" if is_high_risk else "MILD", "10")
        for s, is_high_risk in high_risk.items()
    ]

    def score(name, is_deceased):
        patients = [
            (s, "F", 50, None, None, DEATH_DATE if is_deceased(s) else None)
            for s in high_risk
        ]
        data_dir = create_data_dir(
            tmp_path / name, patients=patients, diagnoses_icd=diagnoses
        )
        return get_risk_scores(spark, data_dir)

    baseline = score("honest", high_risk.get)
    inverted = score(
        "inverted", lambda subject: high_risk[subject] != (subject % 5 == 0)
    )
    assert compute_roc_auc(baseline.is_deceased, baseline.risk) == 1
    in_fold = baseline.fold == 0
    assert list(inverted.risk[in_fold]) == pytest.approx(list(baseline.risk[in_fold]))


def test_learns_rare_high_risk_diagnosis_among_common_codes(spark, tmp_path):
    # The 300 non-predictive codes have 40 patients each; the two rare codes have 30 each.
    rare_codes = {s: "GRAVE" if s < 30 else "MILD" for s in range(60)}
    common_codes = [
        (s, str((s + 30 * n) % 300)) for s in range(1200) for n in range(10)
    ]
    diagnoses = [
        (s, s, 1, code, "10") for s, code in [*common_codes, *rare_codes.items()]
    ]
    patients = [
        (s, "F", 50, None, None, DEATH_DATE if s < 30 or s >= 900 else None)
        for s in range(1200)
    ]
    risk = get_risk_scores(
        spark, create_data_dir(tmp_path, patients=patients, diagnoses_icd=diagnoses)
    ).risk
    assert risk[:30].min() > risk[30:60].max() + 0.1


@pytest.fixture
def lonely_dir(tmp_path):
    """Create a dataset with too few patients for most folds to see both classes."""
    return create_data_dir(
        tmp_path, patients=[{"subject_id": 1}, {"subject_id": 2, "dod": DEATH_DATE}]
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "lonely_dir", "empty_dir"])
def test_returns_one_probability_per_subject(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scored = mortality_risk_model(spark, data_dir)
    sql = """
        SELECT subject_id, (subject_id % 5 + 5) % 5, count(dod) > 0, true
        FROM patients GROUP BY subject_id"""
    assert_rows_equal(
        scored.selectExpr("subject_id", "fold", "is_deceased", "risk BETWEEN 0 AND 1"),
        run_duckdb_sql(data_dir, sql)[1],
    )
