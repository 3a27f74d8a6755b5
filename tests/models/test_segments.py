"""Patient segments form compact clusters and cover exactly the patients with a valid age."""

import numpy as np
import pytest

from tests.support import assert_rows_equal, create_data_dir, run_duckdb_sql
from wardtally.models.segments import patient_segments

FEATURES_SQL = """
    SELECT subject_id, max(anchor_age),
           (SELECT count(*) FROM diagnoses_icd WHERE subject_id = p.subject_id),
           (SELECT count(DISTINCT hadm_id) FROM diagnoses_icd WHERE subject_id = p.subject_id)
    FROM patients p WHERE anchor_age BETWEEN 0 AND 120 GROUP BY subject_id"""


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_patients_are_close_to_their_segment_centroid(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    segments_df = patient_segments(spark, data_dir)
    assert_rows_equal(
        segments_df.drop("segment"), run_duckdb_sql(data_dir, FEATURES_SQL)[1]
    )

    actual = segments_df.toArrow().to_pandas()
    assert set(actual.segment) == {0, 1, 2, 3, 4}
    assert (
        actual.groupby(["age", "diagnoses", "visits"])["segment"].nunique().max() == 1
    )
    features = np.column_stack(
        [actual.age, np.log1p(actual.diagnoses), np.log1p(actual.visits)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[actual.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == actual.segment).mean() >= 0.9
    assert ((features - centroids[actual.segment]) ** 2).sum() <= 0.3 * (
        features**2
    ).sum()


@pytest.mark.parametrize("ages", [[], [40], [40, 40, None, 121], [20, 20, 80]])
def test_small_input_has_one_segment_per_distinct_feature_vector(spark, tmp_path, ages):
    patients = [
        {"subject_id": subject, "anchor_age": age} for subject, age in enumerate(ages)
    ]
    actual = (
        patient_segments(spark, create_data_dir(tmp_path, patients=patients))
        .toArrow()
        .to_pandas()
    )
    assert sorted(actual.age) == [age for age in ages if age and age <= 120]
    assert actual.segment.nunique() == actual.age.nunique()
