"""Find personal data without labels, by weak supervision (Ratner et al., 2016).

Patterns propose spans and labelers vote on them (see `pii_labelers`). The votes on all spans of
the corpus are counted by their combination; expectation-maximisation turns those counts into
reliabilities and soft labels, from which a classifier for spans is trained.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    exp,
    greatest,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from eventstrata.llm.corpus import texts
from eventstrata.llm.label_model import LabelModel
from eventstrata.llm.logistic import LogisticModel
from eventstrata.llm.pii_labelers import PII_KINDS, build_labelers
from eventstrata.llm.spans import find_pattern_matches
from eventstrata.llm.workspace import scratch
from eventstrata.runtime import materialise

BASE_KINDS = [name for name, kind in PII_KINDS.items() if kind.is_base]


def personal_data(documents: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Each document's `spans` of personal data, by `start` and then in the order of KINDS.

    A span has `start` and `end` in code points, `kind`, `is_base` and the classifier's
    `probability`. Valid e-mail and IP addresses, card and international phone numbers are base
    spans and always listed. Any other candidate is added if its probability reaches `threshold`
    and it overlaps no base span. `spans.redact` blanks them out.

    Null and empty texts have no spans. Rows without an id are left out, rows that share an id
    count once, further columns are ignored and an empty corpus gives no rows.
    """
    corpus = texts(documents)
    with scratch(documents.sparkSession) as persist:
        candidates_df = materialise(candidates(corpus), "candidates")
        scored_df = candidates_df.withColumn(
            "probability", SpanModel.fit(candidates_df).probability()
        )
        accepted_df = scored_df.filter(
            col("is_base") | (col("probability") >= threshold)
        )
        spans_df = persist(
            _by_document(_drop_base_overlaps(accepted_df)), "personal-data"
        )
    result_df = corpus.select("doc_id").join(spans_df, "doc_id", "left")
    return result_df.withColumn("spans", coalesce("spans", array()))


def candidates(corpus: DataFrame) -> DataFrame:
    """Return candidate spans of every kind with labeler `votes` and `shape` features, but no text."""
    flagged_df = corpus.withColumn("has_digit", col("text").rlike("[0-9]"))
    prefilters = {
        name: col("has_digit") for name, kind in PII_KINDS.items() if kind.has_digit
    }
    prefilters["email"] = col("text").contains("@")
    prefilters["spelled_email"] = col("text").contains("[at") | col("text").contains(
        "(at"
    )
    matches_df = find_pattern_matches(
        flagged_df, {name: kind.pattern for name, kind in PII_KINDS.items()}, prefilters
    )

    shape_features = [col("kind") == name for name in PII_KINDS] + [
        length("value") >= 10,
        length("value") >= 40,
        col("before").rlike(r":\s*\z"),
    ]
    votes = struct(*(vote.alias(name) for name, vote in build_labelers().items()))
    return matches_df.withColumn("votes", votes).select(
        "doc_id",
        "kind",
        "start",
        "end",
        (col("kind").isin(BASE_KINDS) & (col("votes.regex_form") > 0)).alias("is_base"),
        "votes",
        array(shape_features).cast("array<int>").alias("shape"),
    )


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler reliabilities and a span classifier over vote and shape features."""

    reliabilities: dict[str, float]
    classifier: LogisticModel

    @classmethod
    def fit(cls, candidates_df: DataFrame) -> Self:
        """Fit on all `candidates`, collecting only distinct (votes, shape) pairs to the driver.

        Both have low cardinality, so the collected row count is bounded regardless of corpus size.
        """
        labeler_names = candidates_df.schema["votes"].dataType.names
        rows = sorted(candidates_df.groupBy("votes", "shape").count().collect())
        votes = np.array([row.votes for row in rows]).reshape(-1, len(labeler_names))
        counts = np.array([row["count"] for row in rows])
        label_model = LabelModel.fit(votes, counts)

        features = (
            np.column_stack([votes, [row.shape for row in rows]]) if rows else votes
        )
        has_votes = np.any(votes != 0, axis=1)
        classifier = LogisticModel.fit(
            features, label_model.posteriors(votes), counts * has_votes, 1e-3
        )
        return cls(
            dict(zip(labeler_names, label_model.reliabilities.tolist(), strict=True)),
            classifier,
        )

    def probability(self) -> Column:
        """Return a candidate's predicted PII probability, or 0 if it has no positive vote."""
        votes = [col("votes")[name] for name in self.reliabilities]
        weights = self.classifier.weights.tolist()
        features = votes + [col("shape")[i] for i in range(len(weights) - len(votes))]
        margin = sum(
            value * weight for value, weight in zip(features, weights, strict=True)
        )
        score = 1 / (1 + exp(-margin - self.classifier.bias))
        return when(greatest(*votes) > 0, score).otherwise(0.0)


def _drop_base_overlaps(spans: DataFrame) -> DataFrame:
    """Drop non-base spans that overlap a base span."""
    doc_window = Window.partitionBy("doc_id")
    is_base = col("is_base")
    start = col("start")
    end = col("end")
    prev_base_end = F.max(when(is_base, end)).over(doc_window.orderBy(start))
    next_base_start = F.min(when(is_base, start)).over(doc_window.orderBy(start.desc()))
    overlaps = coalesce((prev_base_end > start) | (next_base_start < end), lit(False))
    return spans.withColumn("overlaps", overlaps).filter(is_base | ~col("overlaps"))


def _by_document(spans: DataFrame) -> DataFrame:
    kind_rank = array_position(lit(list(PII_KINDS)), col("kind")).alias("rank")
    span = struct("start", "end", "kind", "is_base", "probability").alias("span")
    sorted_spans = sort_array(collect_list(struct("start", kind_rank, span)))
    return spans.groupBy("doc_id").agg(sorted_spans["span"].alias("spans"))
