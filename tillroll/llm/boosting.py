"""Gradient-boosted trees for binary classification, using only DataFrame functions.

Each tree level takes one aggregation: gradients are summed by node, feature and bin, and the best
splits are chosen from that histogram, whose size does not depend on the data. The trained model
is applied as a column expression.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    percentile_approx,
    posexplode,
)

from tillroll.sources.scratch import discarding_intermediates, materialize

_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 1e-6


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters: number of trees, maximum depth, learning rate and bins per feature."""

    trees: int = 12
    depth: int = 3
    learning_rate: float = 0.5
    bins: int = 32


@dataclass
class Tree:
    """A tree rooted at node 1. Node n sends values <= its threshold to 2n, and others to 2n + 1."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=lambda: {1: 0.0})

    def sql(self, leaf_values: Mapping[int, float], node: int = 1) -> str:
        """Build a SQL expression that looks up the row's leaf in `leaf_values`."""
        if node not in self.splits:
            return f"{float(leaf_values[node])!r}D"
        feature, threshold = self.splits[node]
        left = self.sql(leaf_values, 2 * node)
        right = self.sql(leaf_values, 2 * node + 1)
        return f"if(`{feature}` <= {threshold!r}D, {left}, {right})"


@dataclass(frozen=True)
class BoostedTrees:
    """An additive model made of the label's prior log odds and a sequence of trees."""

    prior: float
    trees: Sequence[Tree] = ()

    def probability(self) -> Column:
        """Return the positive-class probability, computed from the feature columns."""
        terms = [f"{self.prior!r}D", *(tree.sql(tree.values) for tree in self.trees)]
        return expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


def fit_boosted_trees(
    train_df: DataFrame, features: Sequence[str], params: BoostingParams
) -> BoostedTrees:
    """Minimise the logistic loss on a boolean `label` by Newton steps. Features must not be null.

    The model predicts 0.5 for empty input, and the smoothed positive rate for single-class input.
    """
    percentiles = [step / params.bins for step in range(1, params.bins + 1)]
    quantiles = (
        percentile_approx(col(name).cast("double"), percentiles) for name in features
    )
    n_rows, n_positives, *thresholds = train_df.agg(
        count("*"), count_if("label"), *quantiles
    ).first()
    model = BoostedTrees(math.log((n_positives + 1) / (n_rows - n_positives + 1)))
    if not 0 < n_positives < n_rows:
        return model
    binned_cols = [
        _round_up_to_threshold(name, sorted(set(edges)))
        for name, edges in zip(features, thresholds)
    ]
    with discarding_intermediates():
        bin_counts_df = materialize(train_df.groupBy(*binned_cols, "label").count())
        for _ in range(params.trees):
            tree = _grow_tree(bin_counts_df, features, model, params)
            if not tree.splits:
                break
            model = BoostedTrees(model.prior, (*model.trees, tree))
    return model


def _round_up_to_threshold(feature: str, thresholds: Sequence[float]) -> Column:
    """Round the feature up to the nearest threshold, which preserves every split decision."""
    cases = " ".join(
        f"when `{feature}` <= {threshold!r}D then {threshold!r}D"
        for threshold in thresholds
    )
    return expr(f"case {cases} else double('inf') end").alias(feature)


def _grow_tree(
    bin_counts_df: DataFrame,
    features: Sequence[str],
    model: BoostedTrees,
    params: BoostingParams,
) -> Tree:
    gradients_df = bin_counts_df.withColumn(
        "estimate", model.probability()
    ).withColumns(
        {
            "gradient": expr("count * (estimate - int(label))"),
            "hessian": expr("count * estimate * (1 - estimate)"),
        }
    )
    tree = Tree()
    for level in range(params.depth):
        leaf_id = expr(tree.sql({node: node for node in tree.values})).cast("int")
        exploded_features = posexplode(array(*features)).alias("feature", "cut")
        histogram_df = (
            gradients_df.select(leaf_id.alias("node"), "gradient", "hessian", *features)
            .select("node", "gradient", "hessian", exploded_features)
            .groupBy("node", "feature", "cut")
            .sum("gradient", "hessian")
        )
        bins = defaultdict(lambda: defaultdict(list))
        for node, feature_index, threshold, gradient, hessian in sorted(
            histogram_df.collect()
        ):
            if node >= 2**level:
                bins[node][features[feature_index]].append(
                    (threshold, gradient, hessian)
                )
        was_split = [
            _try_split_leaf(tree, node, bins[node], params.learning_rate)
            for node in bins
        ]
        if not any(was_split):
            break
    return tree


def _try_split_leaf(
    tree: Tree, node: int, bins: Mapping[str, list], learning_rate: float
) -> bool:
    """Split the leaf at the threshold with the highest gain; return False if none lowers the loss."""

    def leaf_score(gradient: float, hessian: float) -> float:
        return gradient**2 / (hessian + _L2_PENALTY)

    best_gain, best_split = _MIN_SPLIT_GAIN, None
    for feature, sorted_bins in bins.items():
        total = [sum(row[i] for row in sorted_bins) for i in (1, 2)]
        left = (0.0, 0.0)
        for threshold, gradient, hessian in sorted_bins[:-1]:
            left = (left[0] + gradient, left[1] + hessian)
            right = (total[0] - left[0], total[1] - left[1])
            # Round so that floating-point summation order does not break ties between splits.
            gain = round(leaf_score(*left) + leaf_score(*right) - leaf_score(*total), 6)
            if gain > best_gain:
                best_gain = gain
                best_split = (feature, threshold, left, right)
    if best_split is None:
        return False
    tree.splits[node] = best_split[:2]
    for child, (gradient, hessian) in enumerate(best_split[2:], start=2 * node):
        tree.values[child] = round(
            -learning_rate * gradient / (hessian + _L2_PENALTY), 6
        )
    return True
