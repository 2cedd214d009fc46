"""Test the quality classifier on held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventstrata.llm.corpus import read_table
from eventstrata.llm.logistic import LogisticModel, sigmoid
from eventstrata.llm.quality import CoTrainingConfig, co_train, score_quality
from eventstrata.llm.quality_views import views
from eventstrata.runtime import materialise
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_corpus_df


def test_held_out_accuracy_and_calibration_from_few_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels_df = read_table(spark, data_dir, "labels")
    is_train = F.hash("doc_id") % 2 == 0
    features_df = materialise(
        views(read_table(spark, data_dir, "documents"), ["source"]), "views"
    )
    model = co_train(
        features_df,
        labels_df.where(is_train),
        CoTrainingConfig(120, 2, per_exchange=60),
    )
    # Each view trains on 75% of the labels plus pseudo-labelled examples from the other view.
    assert all(90 < count <= 90 + 2 * 60 for count in model.n_examples.values())

    predictions = (
        model.scores(features_df).join(labels_df.where(~is_train), "doc_id").toPandas()
    )
    for score_col in ("content_score", "metadata_score", "score"):
        assert ((predictions[score_col] >= 0.5) == predictions.quality).mean() >= 0.9
    is_positive = predictions.quality == 1
    assert (predictions.score[is_positive] >= 0.5).mean() >= 0.98
    assert (predictions.score[~is_positive] < 0.5).mean() >= 0.85
    assert ((predictions.score - predictions.quality) ** 2).mean() < 0.03


def test_accepts_all_documents_when_no_labels_are_valid(spark):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "long " * 400_000]))
    invalid_labels = [(0, None), (1, 0), (1, 1), (None, 0), (99, 0)]
    labels_df = spark.createDataFrame(invalid_labels, "doc_id long, quality int")
    rows = collect_by_id(score_quality(make_corpus_df(spark, texts), labels_df))
    assert {
        doc_id: (row.score, row.accepted) for doc_id, row in rows.items()
    } == dict.fromkeys(texts, (0.5, True))


def test_logistic_regression_recovers_true_weights():
    features = np.random.default_rng(0).normal(size=(500, 2))
    model = LogisticModel.fit(
        features, sigmoid(features @ [2.0, -1.0] + 0.5), counts=100.0
    )
    assert [*model.weights, model.bias] == pytest.approx([2.0, -1.0, 0.5], abs=0.05)
