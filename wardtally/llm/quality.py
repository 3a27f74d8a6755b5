"""Score document quality with two co-trained classifiers.

Implements co-training (Blum and Mitchell 1998). One classifier uses content features and the other
uses metadata features. In each round, both score all unlabelled documents, and a sample of each
one's high-confidence predictions is added to the other's training set as pseudo-labels.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardtally.llm.corpus import apply_copy_counts
from wardtally.llm.logistic import (
    Classifier,
    fit_classifier,
    fit_stacked_classifier,
    probability,
)
from wardtally.llm.quality_views import (
    FEATURE_SCALE,
    VIEWS,
    to_feature_matrix,
    extract_document_features,
)
from wardtally.workspace import stage, working_folder

_ROWS_PER_BATCH = 2048
# Content features are small fractions, while metadata indicators need stronger regularisation.
_RIDGE_PENALTIES = {
    "content": 0.01 * FEATURE_SCALE**2,
    "metadata": 1.0 * FEATURE_SCALE**2,
}
_SCORES_SCHEMA = "doc_id long, row_hash long, content_score double, metadata_score double, score double"


@dataclass(frozen=True)
class CoTrainingConfig:
    """Settings for co-training from a random sample of at most ``max_labelled`` labelled documents.

    In each of the ``rounds``, a view pseudo-labels at most ``per_round`` documents for the other
    view, chosen from those with a calibrated confidence of at least ``confidence``. These limits
    bound the data collected to the driver, at about 1 KB per document. ``fields`` lists the columns
    used by the metadata view, such as a page's host.
    """

    rounds: int = 3
    confidence: float = 0.99
    max_labelled: int = 20_000
    per_round: int = 1_000
    fields: Sequence[str] = ("source", "lang")
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """One classifier per view, plus a stacking classifier on their log-odds. Predicts 0.5 if untrained."""

    classifiers: Mapping[str, Classifier] = field(default_factory=dict)
    combination: Classifier | None = None

    def scores(self, doc_features: DataFrame) -> DataFrame:
        """Return each view's probability of good quality and the combined ``score``."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
                    yield self._score(batch.slice(start, _ROWS_PER_BATCH))

        return doc_features.mapInArrow(score_batches, _SCORES_SCHEMA)

    def _score(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        log_odds = {view: np.zeros(rows.num_rows) for view in VIEWS}
        for view, classifier in self.classifiers.items():
            log_odds[view] = classifier.log_odds(to_feature_matrix(rows[view]))
        base_log_odds = np.column_stack(list(log_odds.values()))
        combined = (
            probability(self.combination.log_odds(base_log_odds))
            if self.combination
            else 0.5
        )
        return pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "row_hash": rows["row_hash"],
                **{
                    f"{view}_score": probability(view_log_odds)
                    for view, view_log_odds in log_odds.items()
                },
                "score": pc.if_else(rows["has_words"], combined, 0.0),
            }
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    threshold: float = 0.5,
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1) and score all documents.

    Texts are read once. All rounds reuse the two feature views, at about 1 KB per document.

    Returns one row per input row: ``doc_id``, ``content_score``, ``metadata_score``, the combined
    ``score``, ``kept`` (whether ``score >= threshold``) and ``row_hash``.

    Null and blank texts score 0, and long texts are not truncated. Null is treated as a regular
    metadata value. Labels that are null, conflicting or match no document are ignored. Training is
    skipped unless both classes are labelled, and every text with words then scores 0.5. Rows with
    null or duplicate ids are all scored, but training examples are deduplicated by id. Empty input
    gives empty output. Other columns are ignored.
    """
    with working_folder(docs.sparkSession) as folder:
        doc_features = extract_document_features(docs, config.fields, f"{folder}/views")
        scores = co_train(doc_features, labels, config).scores(doc_features)
        is_kept = (F.col("score") >= threshold).alias("kept")
        view_score_cols = (f"{view}_score" for view in VIEWS)
        return stage(
            scores.select("doc_id", *view_score_cols, "score", is_kept, "row_hash")
        )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows kept by :func:`score_quality`, with all columns unchanged."""
    scores = score_quality(docs, labels, config, threshold)
    return apply_copy_counts(docs, scores, F.count_if("kept"), config.fields)


def co_train(
    doc_features: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> QualityModel:
    """Train both classifiers on the output of :func:`extract_document_features`."""
    eligible = doc_features.where("has_words AND doc_id IS NOT NULL")
    consistent_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.avg("quality").alias("label"))
        .where("label IN (0, 1)")
    )
    with working_folder(doc_features.sparkSession) as folder:
        labelled = stage(
            consistent_labels.join(eligible, "doc_id", "left_semi"), folder
        )
        view_labels = labelled.withColumn("pupil", F.explode(F.lit(list(VIEWS))))
        train_sets = _sample_training_examples(
            view_labels, eligible, config.max_labelled, config.seed
        )
        true_labels = train_sets[VIEWS[0]]["label"].to_numpy()
        if len(np.unique(true_labels)) < 2:
            return QualityModel()

        model = _fit_model(train_sets, true_labels, {})
        for round_num in range(1, config.rounds + 1):
            unlabelled = model.scores(eligible).join(labelled, "doc_id", "left_anti")
            pseudo_labels = stage(
                _select_pseudo_labels(unlabelled, config.confidence), folder
            )
            sampled = _sample_training_examples(
                pseudo_labels, eligible, config.per_round, config.seed + round_num
            )
            prev_sets, train_sets = train_sets, {
                v: _append_new_examples(train_sets[v], sampled[v]) for v in VIEWS
            }
            if all(len(train_sets[view]) == len(prev_sets[view]) for view in VIEWS):
                break
            model = _fit_model(train_sets, true_labels, model.classifiers)
        return model


def _fit_model(
    train_sets: Mapping[str, pa.Table],
    true_labels: np.ndarray,
    before: Mapping[str, Classifier],
) -> QualityModel:
    # Sampling leaves the Arrow memory pool holding several times the size of the training sets.
    pa.default_memory_pool().release_unused()
    classifiers, held_out = {}, {}
    for view, examples in train_sets.items():
        features = to_feature_matrix(examples["features"].combine_chunks())
        labels = examples["label"].to_numpy()
        classifiers[view], held_out[view] = fit_classifier(
            features, labels, len(true_labels), _RIDGE_PENALTIES[view], before.get(view)
        )
    base_log_odds = np.column_stack([held_out[view] for view in VIEWS])
    return QualityModel(classifiers, fit_stacked_classifier(base_log_odds, true_labels))


def _select_pseudo_labels(scores: DataFrame, confidence: float) -> DataFrame:
    """Return each view's confident predictions as a ``label`` for the other view (``pupil``)."""
    unpivot_expr = "stack(2, 'metadata', content_score, 'content', metadata_score) AS (pupil, belief)"
    predictions = scores.selectExpr("doc_id", unpivot_expr)
    confident = predictions.where(F.expr("greatest(belief, 1 - belief)") >= confidence)
    return confident.select("doc_id", F.round("belief").alias("label"), "pupil")


def _sample_training_examples(
    candidates: DataFrame, doc_features: DataFrame, max_examples: int, seed: int
) -> dict[str, pa.Table]:
    """Sample at most ``max_examples`` candidate labels per view, with that view's ``features``."""
    sample_key = F.xxhash64(F.lit(seed), "doc_id") / 2.0**64 + 0.5
    # Downsample first, so the window function ranks only slightly more rows than needed.
    fraction = F.lit(1.0)
    for view, count in candidates.groupBy("pupil").count().collect():
        fraction = F.when(
            F.col("pupil") == view, (1.1 * max_examples + 100) / count
        ).otherwise(fraction)
    window_spec = Window.partitionBy("pupil").orderBy(sample_key, "doc_id", "label")
    ranked = (
        candidates.where(sample_key <= fraction)
        .distinct()
        .withColumn("rank", F.row_number().over(window_spec))
    )

    features = F.expr("if(pupil = 'content', content, metadata)")
    sampled = (
        doc_features.join(
            F.broadcast(ranked.where(F.col("rank") <= max_examples)), "doc_id"
        )
        .groupBy("pupil", "doc_id")
        .agg(F.min("label").alias("label"), F.min(features).alias("features"))
        .toArrow()
    )
    return {
        view: sampled.filter(pc.equal(sampled["pupil"], view)).sort_by("doc_id")
        for view in VIEWS
    }


def _append_new_examples(train_set: pa.Table, sampled: pa.Table) -> pa.Table:
    is_new = pc.invert(
        pc.is_in(sampled["doc_id"], train_set["doc_id"].combine_chunks())
    )
    return pa.concat_tables([train_set, sampled.filter(is_new).cast(train_set.schema)])
