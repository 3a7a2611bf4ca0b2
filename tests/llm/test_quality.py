"""Tests for the quality classifier, evaluated on held-out labels."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chattermap.llm import jobs
from chattermap.llm.corpus import read_corpus_table
from chattermap.llm.quality import (
    CoTrainingOptions,
    co_train,
    drop_low_quality,
    learn_metadata,
    learn_text,
    quality_scores,
)
from chattermap.llm.quality_views import describe
from tests.llm.corpora import (
    make_documents_df,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import rows_of

LABEL_SCHEMA = "doc_id long, quality int"


def make_corrupted_text(seed: int, noise: str) -> str:
    """Generate deliberately corrupted text by inserting ``noise`` before every space."""
    return generate_text(seed, 60).replace(" ", f"{noise} ")


def test_predicts_held_out_labels(spark, sample_dir):
    documents_df, labels_df = (
        read_corpus_table(spark, sample_dir, t) for t in ("documents", "labels")
    )
    scores_df = quality_scores(
        documents_df,
        labels_df.where("doc_id % 2 = 0"),
        CoTrainingOptions(max_labelled=150),
    )
    held_out_df = scores_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(F.expr("avg(int(kept))")).collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.1
    assert held_out_df.selectExpr("avg(pow(score - quality, 2))").first()[0] < 0.02


def test_word_features_detect_held_out_toxic_documents(spark, large_dir):
    documents_df, labels_df = (
        read_corpus_table(spark, large_dir, t) for t in ("documents", "labels")
    )
    train_labels_df = labels_df.where("doc_id % 2 = 0").selectExpr(
        "doc_id", "1 - toxic AS quality"
    )
    held_out_df = quality_scores(documents_df, train_labels_df).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        held_out_df.groupBy("toxic").agg(F.expr("avg(int(kept))")).collect()
    )
    assert keep_rates[0] > 0.99 and keep_rates[1] <= 0.2


def test_scores_match_reference_co_training_with_pseudo_labels_from_both_views(spark):
    rows = [
        (
            (n, generate_text(n, 60), "press")
            if n % 2
            else (n, make_corrupted_text(n, "#"), "farm")
        )
        for n in range(400)
    ]
    documents_df = spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    )
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(250)], LABEL_SCHEMA)
    features_df = describe(documents_df, ["source"])
    options = CoTrainingOptions(rounds=2)

    features = features_df.orderBy(F.xxhash64("doc_id")).toArrow()
    ids = features["doc_id"].to_numpy()
    labelled = features.append_column("good", pa.array(ids % 2 == 1)).filter(ids < 250)

    def add_pseudo_labels(teacher) -> pa.Table:
        log_odds = teacher.log_odds(features)
        predicted = features.append_column("good", pa.array(log_odds > 0))
        return pa.concat_tables(
            [labelled, predicted.filter((ids >= 250) & (abs(log_odds) >= np.log(19)))]
        )

    text_model = learn_text(labelled, 250)
    metadata_model = learn_metadata(labelled, 250)
    pseudo_label_counts = []
    for _ in range(options.rounds):
        text_train = add_pseudo_labels(metadata_model)
        metadata_train = add_pseudo_labels(text_model)
        text_model = learn_text(text_train, 250)
        metadata_model = learn_metadata(metadata_train, 250)
        pseudo_label_counts.append(
            {"text": len(metadata_train) - 250, "metadata": len(text_train) - 250}
        )
        assert min(pseudo_label_counts[-1].values()) > 100
    expected = 1 / (
        1 + np.exp(-text_model.log_odds(features) - metadata_model.log_odds(features))
    )

    actual = dict(
        rows_of(
            quality_scores(documents_df, labels_df, options).select("doc_id", "score")
        )
    )
    assert [actual[doc_id] for doc_id in ids] == pytest.approx(expected)
    assert co_train(features_df, labels_df, options).taught == tuple(
        pseudo_label_counts
    )


def test_job_scores_every_document(spark, tiny_dir):
    scores_df = jobs.quality_classifier(spark, tiny_dir).where("score BETWEEN 0 AND 1")
    assert scores_df.count() == read_corpus_table(spark, tiny_dir, "documents").count()


def test_text_view_learns_unlabelled_low_quality_pattern_from_metadata(spark):
    labelled = [(generate_text(seed, 60), "press", 1) for seed in range(150)]
    labelled += [(make_corrupted_text(seed, "###"), "farm", 0) for seed in range(150)]
    unlabelled = [
        (generate_text(seed, 60).upper(), "farm", None) for seed in range(300)
    ]
    new_source_rows = [
        (generate_text(seed, 60).upper(), "new", None) for seed in range(300, 320)
    ]
    df = spark.createDataFrame(
        [
            (doc_id, *row)
            for doc_id, row in enumerate(labelled + unlabelled + new_source_rows)
        ],
        "doc_id long, text string, source string, quality int",
    )

    def get_mean_score(options: CoTrainingOptions) -> float:
        scores_df = quality_scores(df, df, options).join(
            df.where("source = 'new'"), "doc_id"
        )
        return scores_df.agg(F.avg("score")).first()[0]

    co_trained_score = get_mean_score(CoTrainingOptions())
    baseline_score = get_mean_score(replace(CoTrainingOptions(), rounds=0))
    assert co_trained_score < 0.05 and baseline_score > 4 * co_trained_score


def test_handles_edge_case_rows_and_labels(spark):
    rows = make_edge_case_rows() + [
        (100 + s, generate_text(s, 60) if s % 4 else make_corrupted_text(s, "$$$"))
        for s in range(80)
    ]
    labels = [(100 + s, int(s % 4 > 0)) for s in range(40)]
    labels += [(None, 1), (101, None), (100, 1), (102, 1), (12345, 0)]
    documents_df = make_documents_df(spark, rows).withColumns(
        {"source": F.lit(None).cast("string"), "n_chars": F.length("text")}
    )
    filtered = drop_low_quality(
        documents_df, spark.createDataFrame(labels, LABEL_SCHEMA)
    ).toArrow()
    assert filtered.column_names == documents_df.columns
    assert all(split_words(text) for text in filtered["text"].to_pylist())
    regular_ids = sorted(
        doc_id for doc_id in filtered["doc_id"].to_pylist() if 100 <= doc_id < 180
    )
    assert regular_ids == [100 + seed for seed in range(80) if seed % 4]


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_drops_only_blank_texts_when_a_label_class_is_missing(spark, labels):
    labels = spark.createDataFrame(labels, LABEL_SCHEMA)
    actual = rows_of(
        quality_scores(make_documents_df(spark, make_edge_case_rows()), labels)
    )
    expected = [
        (i, None, None, None, bool(split_words(text)))
        for i, text in normalize_rows(make_edge_case_rows())
    ]
    assert sorted(actual) == expected


def test_empty_input_returns_no_rows(spark):
    labels_df = spark.createDataFrame([(1, 0), (2, 1)], LABEL_SCHEMA)
    assert drop_low_quality(make_documents_df(spark, []), labels_df).count() == 0
