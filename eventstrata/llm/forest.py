"""A random forest (Breiman, 2001) trained with aggregations and evaluated as a column expression.

Examples have `features`, an array of integer bins below LEVELS, and a boolean `label`. Each pass
over the examples computes a histogram per splittable node and candidate feature, and grows all
trees by one level.
"""

import math
import random
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    explode,
    get,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from eventstrata.llm.expressions import array_literal, let

LEVELS = 16

# Maps each feature of a node to (bin, total weight, positive weight) tuples, sorted by bin.
_Histograms = dict[int, list[tuple[int, int, int]]]


@dataclass
class TreeNode:
    """A node that routes examples to `left`, or to `left + 1` if `feature` exceeds `threshold`.

    A leaf points to itself. `share` is the fraction of positive examples in the node.
    """

    left: int
    share: float
    feature: int = 0
    threshold: int = LEVELS


@dataclass(frozen=True)
class RandomForest:
    """A binary classifier that stores the nodes of all trees in one flat list, roots first."""

    nodes: list[TreeNode]
    trees: int
    depth: int

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        width: int,
        trees: int = 24,
        depth: int = 8,
        seed: int = 0,
    ) -> Self:
        """Train a forest on materialised `examples` with `width` features and a unique `id`.

        Each pass collects at most trees * 2 ** depth * width * LEVELS rows to the driver. With no
        examples, every predicted probability is 0.5.
        """
        rng = random.Random(seed)
        nodes = [TreeNode(root, 0.5) for root in range(trees)]
        bagged_df = examples.withColumn(
            "tree", explode(sequence(lit(0), lit(trees - 1)))
        )
        bagged_df = bagged_df.withColumn(
            "weight", _poisson_bootstrap_weight(xxhash64("id", "tree", lit(seed)))
        )
        for level in range(depth):
            candidate_features = [
                (
                    rng.sample(range(width), min(width, math.isqrt(width) + 1))
                    if node.left == node_id and 0 < node.share < 1
                    else []
                )
                for node_id, node in enumerate(nodes)
            ]
            if not any(candidate_features):
                break
            leaf = cls(nodes, trees, level)._leaf(col("features"), col("tree"))
            for node_id, histograms in _collect_histograms(
                bagged_df.withColumn("node", leaf), candidate_features
            ).items():
                _split_node(nodes, node_id, histograms)
        return cls(nodes, trees, depth)

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for `features`, averaged over all trees."""
        positive_rates = array_literal((node.share for node in self.nodes), "double")

        def sum_predictions(feature_values: Column) -> Column:
            def add_prediction(acc: Column, root: Column) -> Column:
                return acc + get(positive_rates, self._leaf(feature_values, root))

            return aggregate(
                sequence(lit(0), lit(self.trees - 1)), lit(0.0), add_prediction
            )

        return let(sum_predictions, features) / self.trees

    def _leaf(self, features: Column, root: Column) -> Column:
        left_children, split_features, thresholds = (
            array_literal((getattr(node, name) for node in self.nodes), "int")
            for name in ("left", "feature", "threshold")
        )

        def descend(node_id: Column, _: Column) -> Column:
            goes_right = get(features, get(split_features, node_id)) > get(
                thresholds, node_id
            )
            return get(left_children, node_id) + goes_right.cast("int")

        return aggregate(array_repeat(lit(0), self.depth), root, descend)


def _poisson_bootstrap_weight(row_hash: Column) -> Column:
    """Return a Poisson(1) bootstrap weight, derived from a hash to be stable across retries."""
    uniform = pmod(row_hash, lit(1 << 30)) / (1 << 30)
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(6))
    return sum((uniform >= threshold).cast("int") for threshold in cdf)


def _collect_histograms(
    assigned_df: DataFrame, candidate_features: list[list[int]]
) -> dict[int, _Histograms]:
    histogram_df = (
        assigned_df.filter(col("weight") > 0)
        .withColumn(
            "feature",
            explode(get(array_literal(candidate_features, "array<int>"), "node")),
        )
        .groupBy("node", "feature", get("features", "feature"))
        .agg(F.sum("weight"), F.sum(col("weight") * col("label").cast("int")))
    )
    histograms_by_node = defaultdict(lambda: defaultdict(list))
    for node_id, feature, *bin_stats in sorted(histogram_df.collect()):
        histograms_by_node[node_id][feature].append(tuple(bin_stats))
    return histograms_by_node


def _split_node(nodes: list[TreeNode], node_id: int, histograms: _Histograms) -> None:
    """Split a node to minimise Gini impurity. If no feature varies, leave it for a later pass."""
    node, candidate_splits = nodes[node_id], []
    for feature, histogram in histograms.items():
        bins, weights, positive_weights = zip(*histogram, strict=True)
        total_weight = sum(weights)
        total_positive = sum(positive_weights)
        node.share = total_positive / total_weight
        for threshold, left_weight, left_positive in zip(
            bins[:-1], accumulate(weights), accumulate(positive_weights)
        ):
            child_stats = [
                (left_weight, left_positive),
                (total_weight - left_weight, total_positive - left_positive),
            ]
            impurity = sum(
                positive * (1 - positive / weight) for weight, positive in child_stats
            )
            candidate_splits.append((impurity, feature, threshold, child_stats))
    if candidate_splits:
        _, node.feature, node.threshold, child_stats = min(candidate_splits)
        node.left = len(nodes)
        for weight, positive in child_stats:
            nodes.append(TreeNode(len(nodes), positive / weight))
