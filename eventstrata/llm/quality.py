"""A semi-supervised document quality classifier that learns from few labels by co-training.

One classifier uses content features and the other page metadata (see `quality_views`). In each
round, both score all unlabelled documents and add their most confident predictions to the other's
training set (Blum and Mitchell, 1998). A holdout set is used to calibrate and combine the two.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from eventstrata.llm.logistic import LogisticModel, sigmoid
from eventstrata.llm.quality_views import VIEW_DIMENSIONS, to_feature_matrix, views
from eventstrata.llm.workspace import scratch
from eventstrata.runtime import materialise


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings, which also bound the number of examples collected to the driver.

    At most `max_labelled` labelled documents are used, sampled by id hash. Training runs for up to
    `exchanges` rounds. In each, a view pseudo-labels at most `per_exchange` documents, following
    the class distribution of the labels and requiring a class probability of at least `confidence`.
    """

    max_labelled: int = 20_000
    exchanges: int = 3
    per_exchange: int = 1000
    confidence: float = 0.9


@dataclass(frozen=True)
class QualityModel:
    """An ensemble of one classifier per view, each calibrated with Platt scaling."""

    classifiers: dict[str, LogisticModel]
    calibrations: dict[str, LogisticModel]
    combination: LogisticModel
    n_examples: dict[str, int]

    @classmethod
    def fit(cls, train_sets: dict[str, pa.Table], holdout: pa.Table) -> Self:
        """Fit each view with balanced class weights, then calibrate and combine on `holdout`."""
        holdout_labels = holdout["label"].to_numpy()
        classifiers = {}
        calibrations = {}
        calibrated_margins = []
        for view, train_set in train_sets.items():
            labels = train_set["label"].to_numpy().astype(int)
            sample_weights = len(labels) / (2 * np.bincount(labels)[labels])
            classifiers[view] = LogisticModel.fit(
                to_feature_matrix(train_set, view), labels, sample_weights
            )
            margins = classifiers[view].margins(to_feature_matrix(holdout, view))[
                :, None
            ]
            calibrations[view] = LogisticModel.fit(
                margins, holdout_labels, ridge=1.0, expected_weight=1.0
            )
            calibrated_margins.append(calibrations[view].margins(margins))
        stacked_margins = np.column_stack(calibrated_margins)
        combination = LogisticModel.fit(
            stacked_margins, holdout_labels, ridge=1.0, expected_weight=0.5
        )
        n_examples = {view: len(train_set) for view, train_set in train_sets.items()}
        return cls(classifiers, calibrations, combination, n_examples)

    def scores(self, features: DataFrame) -> DataFrame:
        """Predict each document's probability of high quality, per view and combined as `score`."""
        schema = (
            "doc_id long, content_score double, metadata_score double, score double"
        )
        return features.mapInArrow(self._score, schema)

    def _score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = {}
            for view, classifier in self.classifiers.items():
                raw_margins = classifier.margins(to_feature_matrix(batch, view))
                margins[f"{view}_score"] = self.calibrations[view].margins(
                    raw_margins[:, None]
                )
            margins["score"] = self.combination.margins(
                np.column_stack(list(margins.values()))
            )
            probabilities = {name: sigmoid(values) for name, values in margins.items()}
            yield pa.record_batch({"doc_id": batch["doc_id"], **probabilities})


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    categorical_cols: Sequence[str] = ("source", "lang"),
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Train on `labels` (`doc_id`, `quality` 0 or 1) and score every document, labelled or not.

    A document is `accepted` if its `score` is at least `threshold`. The only extra columns read
    are those in `categorical_cols`, if present; null is treated as its own category.

    Null labels, conflicting labels and labels for unknown documents are ignored. With no labels,
    all scores are 0.5. Null text is treated as empty. Rows with a null id are dropped, rows are
    deduplicated by id and an empty corpus returns no rows.
    """
    with scratch(documents.sparkSession) as persist:
        features = materialise(views(documents, categorical_cols), "views")
        scores = co_train(features, labels, config).scores(features)
        return persist(
            scores.withColumn("accepted", col("score") >= threshold), "quality"
        )


def co_train(
    features: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> QualityModel:
    """Co-train a model on materialised `features` from `quality_views.views`."""
    valid_labels = (
        labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(avg(col("quality").cast("int")).alias("label"))
        .filter(col("label").isin(0, 1))
    )
    labelled_df = materialise(
        features.select("doc_id").join(valid_labels, "doc_id"), "labels"
    )
    sample = labelled_df.orderBy(xxhash64("doc_id")).limit(config.max_labelled)
    sample = _collect_examples(features, sample)
    is_holdout = np.arange(len(sample)) % 4 == 3
    holdout = sample.filter(is_holdout)
    train_sets = dict.fromkeys(VIEW_DIMENSIONS, sample.filter(~is_holdout))
    positive_rate = (sample["label"].to_numpy().sum() + 1) / (len(sample) + 2)

    model = QualityModel.fit(train_sets, holdout)
    labelled_ids = labelled_df.select("doc_id")
    for _ in range(config.exchanges):
        scores = materialise(
            model.scores(features).join(labelled_ids, "doc_id", "anti"), "scores"
        )
        pseudo_labels = materialise(
            _select_pseudo_labels(scores, positive_rate, config), "pseudo-labels"
        )
        new_examples = _collect_examples(features, pseudo_labels)
        if not len(new_examples):
            break
        for view in VIEW_DIMENSIONS:
            view_examples = new_examples.filter(
                new_examples["pupil"].to_numpy() == view
            ).drop_columns("pupil")
            train_sets[view] = pa.concat_tables([train_sets[view], view_examples])
        model = QualityModel.fit(train_sets, holdout)
        labelled_ids = labelled_ids.union(pseudo_labels.select("doc_id"))
    return model


def _collect_examples(features: DataFrame, labels: DataFrame) -> pa.Table:
    """Collect labelled documents' features to the driver. The config bounds the row count."""
    examples = features.join(broadcast(labels), "doc_id").toArrow()
    return examples.sort_by([("label", "ascending"), ("doc_id", "ascending")])


def _select_pseudo_labels(
    scores: DataFrame, positive_rate: float, config: CoTrainingConfig
) -> DataFrame:
    """Select each view's most confident predictions per class to train the other view (`pupil`)."""
    pseudo_label_dfs = []
    for source_view, target_view in zip(
        VIEW_DIMENSIONS, reversed(VIEW_DIMENSIONS), strict=True
    ):
        for label, class_prior in ((0.0, 1 - positive_rate), (1.0, positive_rate)):
            uncertainty = F.abs(col(f"{source_view}_score") - label)
            confident_df = (
                scores.filter(uncertainty <= 1 - config.confidence)
                .orderBy(uncertainty, "doc_id")
                .limit(round(config.per_exchange * class_prior))
            )
            label_cols = {"label": lit(label), "pupil": lit(target_view)}
            pseudo_label_dfs.append(
                confident_df.select("doc_id").withColumns(label_cols)
            )
    return reduce(DataFrame.union, pseudo_label_dfs)
