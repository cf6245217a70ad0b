"""Log-loss boosted trees in which small nodes are never split.

``pyspark.ml`` grows every tree, with its minimum number of rows per leaf.  It has no
minimum for splitting a node, so each new tree is cut back before the next one is fitted:
nodes with fewer rows than the minimum become leaves.  The next tree then corrects what
the cut tree leaves over, as it would with a learner that has both limits.

Each round is a Newton step: a regression tree for (label - p) / (p (1 - p)), weighted
by p (1 - p), whose leaf means are the steps of its rows' log-odds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.scores import sigmoid
from cartcast.operators.trees import MAX_BINS, TREE_FEATURES, VECTOR, BoostedSettings, assemble
from cartcast.session import freeze

# Trees after which the rows' log-odds are stored, which keeps their expression short.
STORED_EVERY = 10


@dataclass(frozen=True)
class Node:
    """A leaf with a value, or a split of one feature at a threshold."""

    value: float
    rows: int
    feature: int = -1
    threshold: float = 0.0
    left: "Node | None" = None
    right: "Node | None" = None

    def column(self, features=TREE_FEATURES) -> Column:
        """The value for a row, as an expression."""
        if self.left is None:
            return F.lit(self.value)
        return (F.when(F.col(features[self.feature]) <= self.threshold, self.left.column(features))
                .otherwise(self.right.column(features)))

    def splits(self) -> list["Node"]:
        """All nodes that are split."""
        return [] if self.left is None else [self, *self.left.splits(), *self.right.splits()]


def cut_back(node, min_split: int) -> Node:
    """A fitted tree's node (a JVM object) with everything below nodes of too few rows taken off."""
    value, rows = float(node.prediction()), int(node.impurityStats().rawCount())
    if node.subtreeDepth() == 0 or rows < min_split:
        return Node(value, rows)
    return Node(value, rows, node.split().featureIndex(), float(node.split().threshold()),
                cut_back(node.leftChild(), min_split), cut_back(node.rightChild(), min_split))


@dataclass(frozen=True)
class BoostedTrees:
    """Starting log-odds and the trees that change them."""

    start: float
    rate: float
    trees: list[Node]

    def margin(self, rounds: int | None = None) -> Column:
        """Log-odds of a row after the first ``rounds`` trees."""
        return sum((F.lit(self.rate) * t.column() for t in self.trees[:rounds]), F.lit(self.start))

    def probability(self) -> Column:
        return sigmoid(self.margin())


def useful_depth(rows: int, settings: BoostedSettings) -> int:
    """The depth that nodes of enough rows can reach: each level above takes a leaf's rows off."""
    return min(settings.max_depth, max(0, (rows - settings.min_split) // max(1, settings.min_leaf) + 1))


def fit_boosted(train: DataFrame, settings: BoostedSettings, label: str = "labels") -> BoostedTrees:
    """Fit with a true minimum of rows to split a node; training rows of one class, or none,
    give a constant model."""
    found = train.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) > 0).alias("positives")).first()
    share = (found["positives"] + 0.5) / (found["rows"] + 1)
    start, grown = math.log(share / (1 - share)), []
    if found["rows"] < settings.min_split or found["positives"] in (0, found["rows"]):
        return BoostedTrees(start, settings.learning_rate, grown)  # no node may be split, or none needs to be
    learner = RandomForestRegressor(
        featuresCol=VECTOR, labelCol="step", weightCol="weight", numTrees=1, bootstrap=False, maxDepth=useful_depth(found["rows"], settings),
        minInstancesPerNode=settings.min_leaf, featureSubsetStrategy=settings.feature_subset,
        subsamplingRate=settings.row_sample, maxBins=MAX_BINS)
    rows = freeze(assemble(train).select(*TREE_FEATURES, VECTOR, F.col(label).alias("label"), F.lit(start).alias("margin")))
    chance = sigmoid(F.col("margin"))
    for number in range(settings.trees):
        weight = F.greatest(chance * (1 - chance), F.lit(1e-6))
        stepped = rows.withColumns({"weight": weight, "step": (F.col("label") - chance) / weight})
        model = learner.copy({learner.seed: settings.seed + number}).fit(stepped)
        grown.append(cut_back(model.trees[0]._call_java("rootNode"), settings.min_split))
        rows = rows.withColumn("margin", F.col("margin") + settings.learning_rate * grown[-1].column())
        if number % STORED_EVERY == STORED_EVERY - 1:
            rows = freeze(rows)
    return BoostedTrees(start, settings.learning_rate, grown)


def score_boosted(model: BoostedTrees, df: DataFrame, keep) -> DataFrame:
    """Rows with ``probability`` of class 1 and ``prediction``."""
    scored = df.select(*keep, model.probability().alias("probability"))
    return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def staged_margins(model: BoostedTrees, df: DataFrame, rounds: list[int], label: str = "labels") -> DataFrame:
    """The label and ``score_r``, the log-odds after the first r trees, for each r in ``rounds``.

    Rows are stored along the way, so no plan holds more than a few trees."""
    rows = df.select(*TREE_FEATURES, label, F.lit(model.start).alias("margin"))
    for number in range(1, max(rounds) + 1):
        if number <= len(model.trees):
            rows = rows.withColumn("margin", F.col("margin") + model.rate * model.trees[number - 1].column())
        if number in rounds:
            rows = rows.withColumn(f"score_{number}", F.col("margin"))
        if number % STORED_EVERY == 0 and number <= len(model.trees):
            rows = freeze(rows)
    return rows.select(label, *[f"score_{r}" for r in rounds])
