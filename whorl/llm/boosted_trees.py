"""Boosted trees that are trained by Spark and run as SQL expressions or on NumPy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A leaf's value, or (feature, split, tree up to the split, tree above it).
Tree = float | tuple[int, float, "Tree", "Tree"]


@dataclass(frozen=True)
class BoostedTrees:
    """A sum of weighted regression trees; positive scores mean label 1."""

    trees: list[tuple[float, Tree]]

    def column(self, features: list[Column]) -> Column:
        """The score as one conditional expression."""
        def value(tree: Tree) -> Column:
            if isinstance(tree, float):
                return F.lit(tree)
            feature, split, low, high = tree
            return F.when(features[feature] <= split, value(low)).otherwise(value(high))
        return sum((weight * value(tree) for weight, tree in self.trees), F.lit(0.0))

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The scores of a (rows, features) array."""
        def value(tree: Tree) -> np.ndarray | float:
            if isinstance(tree, float):
                return tree
            feature, split, low, high = tree
            return np.where(features[:, feature] <= split, value(low), value(high))
        return sum((weight * value(tree) for weight, tree in self.trees), np.zeros(len(features)))


def _tree(node) -> Tree:
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return (int(split.featureIndex()), float(split.threshold()), _tree(node.leftChild()), _tree(node.rightChild()))


def fit_trees(rows: DataFrame, rounds: int = 10, depth: int = 3, weight: str | None = None) -> BoostedTrees:
    """Train on ``rows`` of ``label`` (0.0 or 1.0) and ``f``, an array of numbers.

    A row counts as often as the column ``weight`` says, or once.
    """
    trees = GBTClassifier(maxIter=rounds, maxDepth=depth, seed=7)
    if weight:
        trees.setWeightCol(weight)
    model = trees.fit(rows.select("label", array_to_vector("f").alias("features"), *([weight] if weight else [])))
    return BoostedTrees([(float(w), _tree(t._call_java("rootNode"))) for t, w in zip(model.trees, model.treeWeights)])
