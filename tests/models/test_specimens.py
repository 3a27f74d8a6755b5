"""Test the specimen model on synthetic specimens whose lab values share one latent factor."""

import numpy as np
import pytest

from tests.support import assert_rows_equal, create_data_dir, run_duckdb_sql
from wardtally.models.specimens import lab_value_imputation, specimen_anomaly_scores
from wardtally.statements import load_statement

# Slope of each lab test's value with respect to the latent factor, keyed by itemid.
SLOPES = {1: 1.0, 2: -20.0, 3: 0.5, 4: 3.0, 5: -1.0, 6: 8.0}


def make_specimen(specimen_id, latent_values):
    """Build one result per lab test from the corresponding latent value."""
    return [
        {
            "specimen_id": specimen_id,
            "itemid": itemid,
            "valuenum": str(100 + slope * latent),
        }
        for (itemid, slope), latent in zip(SLOPES.items(), latent_values)
    ]


def make_typical_results():
    rng = np.random.default_rng(10)
    latent_values = rng.normal(size=(600, 1)) + rng.normal(0, 0.3, (600, len(SLOPES)))
    return [
        result
        for specimen_id, row in enumerate(latent_values)
        for result in make_specimen(specimen_id, row)
    ]


def run(query, spark, data_dir, results):
    return (
        query(spark, create_data_dir(data_dir, labevents=results)).toArrow().to_pandas()
    )


def compute_loss_vs_median_baseline(imputed_df):
    """Return the mean capped, IQR-scaled absolute error relative to a per-test median baseline."""
    imputed_df = imputed_df.dropna()
    by_test = imputed_df.groupby("itemid")["observed"]
    iqr = by_test.transform("quantile", 0.75) - by_test.transform("quantile", 0.25)
    is_eligible = (by_test.transform("size") >= 200) & (iqr > 0)
    model_loss, baseline_loss = (
        np.minimum(1, (prediction - imputed_df["observed"]).abs() / iqr)[
            is_eligible
        ].mean()
        for prediction in (imputed_df["estimate"], by_test.transform("median"))
    )
    return model_loss / baseline_loss


def test_held_out_estimates_beat_median_baseline(spark, sample_dir):
    imputed_df = lab_value_imputation(spark, sample_dir).toArrow().to_pandas()
    assert compute_loss_vs_median_baseline(imputed_df) <= 0.96


def test_imputation_uses_other_lab_values_without_target_leakage(spark, tmp_path):
    target, *others = make_specimen(-1, [1.5] * 6)
    estimates = []
    for reported in ("hemolysed", "98.0"):
        results = [*make_typical_results(), *others, {**target, "valuenum": reported}]
        imputed_df = run(lab_value_imputation, spark, tmp_path / reported, results)
        assert compute_loss_vs_median_baseline(imputed_df) < 0.5
        estimates.append(
            imputed_df.query("specimen_id == -1 and itemid == 1")["estimate"].item()
        )
    assert estimates[0] == pytest.approx(float(target["valuenum"]), abs=0.3)
    assert estimates[1] == pytest.approx(estimates[0], abs=1e-9)


@pytest.mark.usefixtures("at_any_size")
@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_every_result_of_a_numeric_lab_test_has_a_finite_estimate(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    expected_sql = f"""
        SELECT specimen_id, itemid, max(value), true FROM ({load_statement("lab_values")})
        GROUP BY specimen_id, itemid QUALIFY count(max(value)) OVER (PARTITION BY itemid) > 0"""
    imputed_df = lab_value_imputation(spark, data_dir)
    assert_rows_equal(
        imputed_df.selectExpr(
            "specimen_id", "itemid", "observed", "abs(estimate) < double('inf')"
        ),
        run_duckdb_sql(data_dir, expected_sql)[1],
    )


def test_mixed_specimen_scores_highest_and_single_outlier_is_not_flagged(
    spark, tmp_path
):
    mixed_id = -1
    sick_id = -2
    mistyped_id = -3
    single_value_id = -4
    results = [
        *make_typical_results(),
        *make_specimen(mixed_id, [1.5, 1.5, 1.5, -1.5, -1.5, -1.5]),
        *make_specimen(sick_id, [2.2] * 6),
        *make_specimen(mistyped_id, [0, 0, 0, 0, 0, 50]),
        *make_specimen(single_value_id, [1]),
    ]
    scores = run(specimen_anomaly_scores, spark, tmp_path, results).set_index(
        "specimen_id"
    )
    assert scores.score.idxmax() == mixed_id and scores.is_unusual[mixed_id]
    assert not scores.is_unusual[[sick_id, mistyped_id]].any()
    assert scores.single_outliers[mistyped_id] == 1
    assert (
        np.isnan(scores.score[single_value_id])
        and scores.reason[single_value_id] == "fewer than two numeric values"
    )
    assert scores.is_unusual.mean() < 0.02


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_every_specimen_has_a_finite_score_or_a_reason(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores = specimen_anomaly_scores(spark, data_dir).toArrow().to_pandas()
    _, specimens = run_duckdb_sql(
        data_dir, "SELECT DISTINCT specimen_id FROM labevents"
    )
    assert sorted(zip(scores.specimen_id)) == sorted(specimens)
    assert (np.isfinite(scores.score) == scores.reason.isna()).all()
