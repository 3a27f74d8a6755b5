"""Co-training detects low-quality documents, including types with no labelled examples."""

import codecs

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows
from wardtally.llm import quality
from wardtally.llm.corpus import read_documents, read_labels
from wardtally.llm.logistic import fit_classifier, probability
from wardtally.llm.quality import (
    CoTrainingConfig,
    co_train,
    drop_low_quality,
    score_quality,
)
from wardtally.llm.quality_views import extract_document_features

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(seed):
    """Generate synthetic low-quality text in uppercase with excessive punctuation."""
    return generate_text(seed, 60).upper().replace(" ", "!! ")


def test_probabilities_are_calibrated_on_unseen_rows():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6000, 150)).astype(np.float32)
    labels = (rng.random(6000) < probability(2 * features[:, 0])).astype(float)
    classifier, _ = fit_classifier(
        features[:1000], labels[:1000], trusted=1000, ridge=0.05
    )
    scores = probability(classifier.log_odds(features[1000:]))
    true_labels = labels[1000:]
    for bin_start in (0, 0.25, 0.5, 0.75):
        in_bin = (bin_start <= scores) & (scores < bin_start + 0.25)
        assert scores[in_bin].mean() == pytest.approx(
            true_labels[in_bin].mean(), abs=0.06
        )


def test_co_training_learns_unlabelled_spam_type_from_other_view(spark, tmp_path):
    rows = [(n, generate_text(n, 60), "press") for n in range(300)]
    rows += [(n, generate_text(n, 60).swapcase(), "spam") for n in range(300, 500)]
    # Only the source identifies this spam type. The last 50 are held out and use a high-quality source.
    scrambled = {
        n: codecs.encode(generate_text(n, 60), "rot13") for n in range(500, 750)
    }
    rows += [(n, text, "spam" if n < 700 else "press") for n, text in scrambled.items()]
    labels = create_df(
        spark, [(n, int(n < 300)) for n in range(100, 500)], LABELS_SCHEMA
    )
    features = extract_document_features(
        documents(spark, rows), ["source"], f"{tmp_path}/views"
    )

    def count_detected_held_out_spam(rounds):
        config = CoTrainingConfig(rounds=rounds, confidence=0.7)
        model = co_train(features.where("doc_id < 700"), labels, config)
        scores = model.scores(features)
        assert scores.where("doc_id < 100 AND content_score < 0.5").isEmpty()
        return scores.where("doc_id >= 700 AND content_score < 0.5").count()

    assert count_detected_held_out_spam(0) < 5
    assert count_detected_held_out_spam(2) > 45


def test_training_respects_sample_limits_and_is_deterministic(spark, monkeypatch):
    rows = [
        (n, generate_low_quality_text(n) if n % 3 == 0 else generate_text(n, 60))
        for n in range(600)
    ]
    labels = create_df(spark, [(n, int(n % 3 > 0)) for n in range(400)], LABELS_SCHEMA)
    training_sizes = []

    def record_training_size(features, *args):
        training_sizes.append(len(features))
        return fit_classifier(features, *args)

    monkeypatch.setattr(quality, "fit_classifier", record_training_size)
    config = CoTrainingConfig(rounds=1, confidence=0.8, max_labelled=120, per_round=10)
    scores = score_quality(documents(spark, rows), labels, config)
    assert training_sizes == [120, 120, 130, 130]
    assert_rows_equal(
        scores.select("doc_id", "kept"), [(n, n % 3 > 0) for n in range(600)]
    )
    assert_rows_equal(
        score_quality(documents(spark, rows[::-1], 5), labels, config),
        collect_sorted_rows(scores),
    )


def test_handles_edge_case_rows_and_labels(spark):
    high_quality = [
        (100 + n, generate_text(n, 1 + n**2 // 20), None) for n in range(100)
    ]
    low_quality = [(200 + n, generate_low_quality_text(n), None) for n in range(40)] + [
        (None, generate_low_quality_text(50), None)
    ] * 2
    labels = [(doc_id, 1) for doc_id, *_ in high_quality] + [
        (200 + n, 0) for n in range(30)
    ] * 2
    labels += [(230, 1), (230, 0), (231, None), (None, 1), (999, 0), (232, 7), (1, 1)]
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *high_quality, *low_quality])
    )
    filtered_docs = drop_low_quality(
        docs,
        with_conflicting_columns(create_df(spark, labels, LABELS_SCHEMA)),
        CoTrainingConfig(1),
    )
    assert filtered_docs.dtypes == docs.dtypes
    assert_rows_equal(
        filtered_docs.select("doc_id", "text"),
        [row[:2] for row in [*EDGE_CASE_ROWS[3:], *high_quality]],
    )


@pytest.mark.parametrize("labels", [[], [(4, 0), (5, 0)]])
def test_keeps_all_non_blank_documents_when_a_class_is_missing(spark, labels):
    scores = score_quality(
        documents(spark, EDGE_CASE_ROWS[:5]), create_df(spark, labels, LABELS_SCHEMA)
    )
    expected = [(n, 0.5 * (n > 3), n > 3) for n in range(1, 6)]
    assert_rows_equal(scores.select("doc_id", "score", "kept"), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        drop_low_quality(
            documents(spark, []), create_df(spark, [(1, 1)], LABELS_SCHEMA)
        ),
        [],
    )


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels = read_labels(spark, sample_dir)
    scores = score_quality(
        read_documents(spark, sample_dir), labels.where("doc_id % 2 = 0")
    )
    held_out = scores.join(labels.where("doc_id % 2 = 1"), "doc_id")
    by_label = held_out.selectExpr("quality", "int(kept) AS kept").groupBy("quality")
    retention_rates = dict(collect_sorted_rows(by_label.avg("kept")))
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.1
