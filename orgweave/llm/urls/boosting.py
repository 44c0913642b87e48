"""Gradient-boosted trees for binary classification, trained with aggregations and scored as one SQL expression.

Each tree level requires one aggregation of gradients by node, feature and bin (Chen and Guestrin, 2016).
Only these histograms are collected to the driver, and their size is independent of the row count.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgweave.runtime import checkpoint_as_table

BINS = 16
L2_PENALTY = 1.0
MIN_GAIN = 1.0

# Sum gradients as fixed-point integers so that training is deterministic regardless of row order.
_FIXED_POINT_UNIT = 1e-9

GradientStats = tuple[float, float]


@dataclass
class Tree:
    """Decision tree with heap-indexed nodes: the root is 1, and node ``n`` has children ``2n`` and ``2n + 1``."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, give_node: bool = False, node: int = 1) -> str:
        """Build a SQL expression for a row's leaf value, or for its leaf node id if ``give_node`` is set."""
        if node not in self.splits:
            return str(node) if give_node else f"{self.values[node]!r}D"
        feature, threshold = self.splits[node]
        left = self.sql(give_node, 2 * node)
        right = self.sql(give_node, 2 * node + 1)
        return f"if(`{feature}` <= {threshold!r}D, {left}, {right})"


@dataclass
class BoostedTrees:
    """Tree ensemble whose outputs are added to the ``base`` log odds."""

    base: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self) -> Column:
        """Return the positive-class probability, computed from the feature columns used in training."""
        log_odds = " + ".join([f"{self.base!r}D", *(tree.sql() for tree in self.trees)])
        return F.expr(f"1 / (1 + exp(-({log_odds})))")


def fit_boosted_trees(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    max_trees: int = 8,
    max_depth: int = 3,
    learning_rate: float = 0.6,
) -> BoostedTrees:
    """Fit trees that minimise logistic loss on the boolean ``label``. ``df`` should be a bounded, materialized sample.

    Boosting stops early when no split exceeds `MIN_GAIN`. With empty input, the model always predicts 0.5.
    """
    percentiles = F.lit([i / BINS for i in range(1, BINS)])
    [(count, positives, *quantiles)] = df.agg(
        F.count(label),
        F.count_if(label),
        *[F.percentile(name, percentiles) for name in features],
    ).collect()
    model = BoostedTrees(math.log((positives + 0.5) / (count - positives + 0.5)))
    if positives in (0, count):
        return model
    bin_edges = {name: sorted(set(values)) for name, values in zip(features, quantiles)}
    # Replace each value with its bin's upper edge so the same split thresholds work on raw and binned rows.
    binned_cols = [
        F.expr(_build_bin_edge_sql(name, bin_edges[name])).alias(name)
        for name in features
    ]
    binned_df = checkpoint_as_table(
        df.groupBy(*binned_cols).agg(
            F.count(label).alias("_n"), F.count_if(label).alias("_true")
        )
    )
    for _ in range(max_trees):
        tree = _grow_tree(
            binned_df.withColumn("_p", model.probability()),
            features,
            max_depth,
            learning_rate,
        )
        if not tree.splits:
            break
        model.trees.append(tree)
    return model


def _build_bin_edge_sql(feature: str, edges: Sequence[float]) -> str:
    return f"CASE {' '.join(f'WHEN `{feature}` <= {edge!r}D THEN {edge!r}D' for edge in edges)} ELSE double('inf') END"


def _grow_tree(
    scored_df: DataFrame, features: Sequence[str], max_depth: int, learning_rate: float
) -> Tree:
    tree = Tree()
    for level in range(max_depth):
        splits = {
            node: _find_best_split(bins)
            for node, bins in _compute_histograms(
                scored_df, features, tree, level
            ).items()
        }
        for node, split in splits.items():
            if split:
                tree.splits[node], left, right = split
                tree.values |= {
                    2 * node: learning_rate * _newton_step(left),
                    2 * node + 1: learning_rate * _newton_step(right),
                }
        if not any(splits.values()):
            break
    return tree


def _compute_histograms(
    scored_df: DataFrame, features: Sequence[str], tree: Tree, level: int
) -> dict[int, dict[str, list]]:
    """Return sorted (upper edge, gradient, hessian) bins for each feature of each node at ``level``."""
    map_args = ", ".join(f"'{name}', `{name}`" for name in features)
    bin_stats = (
        scored_df.selectExpr(
            f"{tree.sql(give_node=True)} AS node",
            f"bigint((_p * _n - _true) / {_FIXED_POINT_UNIT}) AS gradient",
            f"bigint(_p * (1 - _p) * _n / {_FIXED_POINT_UNIT}) AS curvature",
            f"map({map_args}) AS edges",
        )
        .filter(f"node >= {2**level}")
        .select("*", F.explode("edges").alias("feature", "edge"))
        .groupBy("node", "feature", "edge")
        .sum("gradient", "curvature")
    )
    histograms = defaultdict(lambda: defaultdict(list))
    for node, feature, edge, gradient, hessian in sorted(bin_stats.collect()):
        histograms[node][feature].append(
            (edge, gradient * _FIXED_POINT_UNIT, hessian * _FIXED_POINT_UNIT)
        )
    return histograms


def _find_best_split(
    histograms: dict[str, list],
) -> tuple[tuple[str, float], GradientStats, GradientStats] | None:
    best_split, best_gain = None, MIN_GAIN
    for feature, bins in histograms.items():
        parent = sum(entry[1] for entry in bins), sum(entry[2] for entry in bins)
        left = 0.0, 0.0
        for edge, gradient, hessian in bins[:-1]:
            left = left[0] + gradient, left[1] + hessian
            right = parent[0] - left[0], parent[1] - left[1]
            if (
                gain := _structure_score(left)
                + _structure_score(right)
                - _structure_score(parent)
            ) > best_gain:
                best_split = ((feature, edge), left, right)
                best_gain = gain
    return best_split


def _structure_score(stats: GradientStats) -> float:
    return stats[0] ** 2 / (stats[1] + L2_PENALTY)


def _newton_step(stats: GradientStats, max_step: float = 5.0) -> float:
    """Return the Newton step, clipped because a rare class's small initial hessian makes a full step overshoot."""
    return max(-max_step, min(max_step, -stats[0] / (stats[1] + L2_PENALTY)))
