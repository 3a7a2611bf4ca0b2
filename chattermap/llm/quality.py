"""Classify document quality with co-training (Blum and Mitchell, 1998).

One classifier uses a document's text and another uses its metadata. Both are first trained on a
bounded sample of labelled documents. In each round, each one scores the whole corpus and provides
high-confidence pseudo-labels to the other. Their calibrated odds are then multiplied to score every
document. The texts are read once; the rounds scan only the extracted features.
"""

import itertools
import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.llm.arrays import rebatch_by_size
from chattermap.llm.logistic import (
    LinearModel,
    base_log_odds,
    fit_calibrated,
    probability,
)
from chattermap.llm.quality_views import (
    fit_lexicon,
    cross_fitted_text_view,
    describe,
    metadata_view,
    stretches,
    text_view,
)
from chattermap.llm.selection import without
from chattermap.sources.workspace import materialize

logger = logging.getLogger(__name__)

# L2 penalty for each view. Categories with few examples need stronger regularization.
TEXT_PENALTY = 0.01
METADATA_PENALTY = 1.0


@dataclass(frozen=True)
class CoTrainingOptions:
    """Options for training and applying the quality classifier.

    Training uses at most ``max_labelled`` labelled documents, sampled by a hash of their ids. Each
    round adds up to ``per_round`` pseudo-labels per view, capped at the number of true labels, from
    documents that the other view classifies with a probability of at least ``confidence``. A
    document is kept if its score is at least ``threshold``.
    """

    metadata: tuple[str, ...] = ("source", "lang", "n_chars")
    max_labelled: int = 20_000
    rounds: int = 3
    per_round: int = 1_000
    confidence: float = 0.95
    threshold: float = 0.5


@dataclass(frozen=True)
class Classifier:
    """A calibrated model for one ``view``, which reads the given feature ``columns``."""

    columns: tuple[str, ...]
    view: Callable[[pa.RecordBatch | pa.Table], np.ndarray]
    model: LinearModel

    def log_odds(self, features: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Return the log odds that each document is high quality."""
        matrices = (self.view(features[rows]) for rows in stretches(len(features)))
        return np.concatenate([self.model.log_odds(matrix) for matrix in matrices])


@dataclass(frozen=True)
class QualityModel:
    """The classifier for each view, and the prior log odds of a high-quality document.

    ``taught`` records how many pseudo-labels each view provided to the other in each round.
    """

    text: Classifier
    metadata: Classifier
    base: float
    taught: tuple[dict[str, int], ...]

    def scores(self, features: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Return per-view and combined quality probabilities, treating the views as independent."""
        text_log_odds = self.text.log_odds(features)
        metadata_log_odds = self.metadata.log_odds(features)
        return {
            "text_score": probability(text_log_odds),
            "metadata_score": probability(metadata_log_odds),
            "score": probability(text_log_odds + metadata_log_odds - self.base),
        }


def quality_scores(
    documents: DataFrame,
    labels: DataFrame,
    options: CoTrainingOptions = CoTrainingOptions(),
) -> DataFrame:
    """Return ``doc_id``, ``text_score``, ``metadata_score``, ``score`` and ``kept`` for each row.

    ``labels`` has ``doc_id`` and a ``quality`` of 0 or 1. Null labels and labels with no matching
    document are ignored; if a document has several, the lowest is used. Training requires both
    classes; otherwise scores are null and no document is rejected by score. Null or blank text is
    never kept. Duplicate rows get the same result, and empty input returns no rows.
    """
    features = materialize(describe(documents, options.metadata))
    model = co_train(features, labels, options)
    # Arrow would otherwise hold the training examples' memory for the rest of the session.
    pa.default_memory_pool().release_unused()
    score_columns = ("text_score", "metadata_score", "score")

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "words"):
            null_scores = dict.fromkeys(
                score_columns, pa.nulls(len(batch), pa.float64())
            )
            scores = model.scores(batch) if model else null_scores
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **scores, "kept": batch["has_words"]}
            )

    schema = f"doc_id long, {' double, '.join(score_columns)} double, kept boolean"
    keep_condition = F.expr(f"kept AND coalesce(score >= {options.threshold}, true)")
    return features.mapInArrow(score_batches, schema).withColumn("kept", keep_condition)


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    options: CoTrainingOptions = CoTrainingOptions(),
) -> DataFrame:
    """Return the rows of documents kept by ``quality_scores``, preserving all columns."""
    rejected_ids = (
        quality_scores(documents, labels, options).where("NOT kept").select("doc_id")
    )
    return without(documents, materialize(rejected_ids))


def co_train(
    features: DataFrame, labels: DataFrame, options: CoTrainingOptions
) -> QualityModel | None:
    """Train both views on materialized features. Return None unless both classes are present."""
    sample = _labelled_sample(features, labels, options.max_labelled)
    true_labels = sample["good"].to_numpy()
    if len(np.unique(true_labels)) < 2:
        return None

    trainers = {"text": learn_text, "metadata": learn_metadata}
    classifiers = {name: train(sample, len(sample)) for name, train in trainers.items()}
    labelled_ids = sample["doc_id"].to_numpy()
    pseudo_label_counts = []
    for round_number in range(1, options.rounds + 1):
        sample_size = round_number * min(options.per_round, len(sample))
        pseudo_labelled = {
            name: _sample_examples(
                features,
                _select_pseudo_labels(features, classifier, labelled_ids, options),
                sample_size,
            )
            for name, classifier in classifiers.items()
        }
        for teacher, student in itertools.permutations(trainers):
            if len(pseudo_labelled[teacher]):
                examples = pa.concat_tables(
                    [sample, pseudo_labelled[teacher]], promote_options="default"
                )
                classifiers[student] = trainers[student](examples, len(sample))
        pseudo_label_counts.append(
            {name: len(table) for name, table in pseudo_labelled.items()}
        )
        logger.info(
            "Pseudo-labels from each view in exchange %d: %s",
            round_number,
            pseudo_label_counts[-1],
        )
    return QualityModel(
        **classifiers,
        base=base_log_odds(true_labels),
        taught=tuple(pseudo_label_counts),
    )


def learn_text(examples: pa.Table, trusted: int) -> Classifier:
    """Fit the text classifier. The first ``trusted`` examples have true labels."""
    labels = examples["good"].to_numpy()
    model = fit_calibrated(
        cross_fitted_text_view(examples), labels, trusted, TEXT_PENALTY
    )
    return Classifier(
        ("form", "words"), partial(text_view, lexicon=fit_lexicon(examples)), model
    )


def learn_metadata(examples: pa.Table, trusted: int) -> Classifier:
    """Fit the metadata classifier. The first ``trusted`` examples have true labels."""
    labels = examples["good"].to_numpy()
    model = fit_calibrated(metadata_view(examples), labels, trusted, METADATA_PENALTY)
    return Classifier(("categories",), metadata_view, model)


def _labelled_sample(
    features: DataFrame, labels: DataFrame, sample_size: int
) -> pa.Table:
    doc_labels = (
        labels.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("min(CAST(quality AS INT)) > 0 AS good"))
    )
    matched_labels = doc_labels.join(features.where("has_words"), "doc_id", "left_semi")
    return _sample_examples(features, matched_labels, sample_size)


def _sample_examples(
    features: DataFrame, labels: DataFrame, sample_size: int
) -> pa.Table:
    """Sample up to ``sample_size`` labelled documents and collect their features and labels."""
    sampled_labels = _sample_rows(materialize(labels), sample_size).distinct()
    examples = features.where("has_words").join(F.broadcast(sampled_labels), "doc_id")
    return _limit_by_hash(examples, sample_size).toArrow()


def _sample_rows(df: DataFrame, sample_size: int) -> DataFrame:
    """Return a deterministic sample: the first ``sample_size`` rows by a hash of ``doc_id``."""
    # Prefiltering by hash during the scan keeps the final sort small regardless of the task count.
    fraction = (2 * sample_size + 100) / max(df.count(), 1)
    return _limit_by_hash(
        df.where(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= fraction), sample_size
    )


def _limit_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    return df.orderBy(F.xxhash64("doc_id"), *df.columns).limit(max_rows)


def _select_pseudo_labels(
    features: DataFrame,
    classifier: Classifier,
    labelled_ids: np.ndarray,
    options: CoTrainingOptions,
) -> DataFrame:
    """Return high-confidence predictions, as ``good``, for documents not in ``labelled_ids``."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            probabilities = probability(classifier.log_odds(batch))
            is_confident = (
                np.maximum(probabilities, 1 - probabilities) >= options.confidence
            )
            predictions = pa.record_batch(
                {"doc_id": batch["doc_id"], "good": probabilities > 0.5}
            )
            yield predictions.filter(
                is_confident & ~np.isin(batch["doc_id"], labelled_ids)
            )

    view_features = features.where("has_words").select("doc_id", *classifier.columns)
    return view_features.mapInArrow(label_batches, "doc_id long, good boolean")
