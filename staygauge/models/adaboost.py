"""AdaBoost.R2 with linear loss (Drucker, 1997), built on MLlib's weighted regression trees."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, expr, lit

from staygauge.functions.expressions import double_literal
from staygauge.models.base import Learner, Predictor
from staygauge.models.search import Interval, integer_range
from staygauge.models.training_set import FEATURES, LABEL, TrainingSet
from staygauge.operators.encoding import Encoding, code_column
from staygauge.sources.workspace import truncate_lineage

# A leaf value, or [feature, threshold, left subtree (<= threshold), right subtree (> threshold)].
Tree = float | list

_VALUES = "_feature_values"
_STAGES_PER_CHECKPOINT = 10


def _feature_array(encoding: Encoding) -> Column:
    scalars = array(*(code_column(code.column) for code in encoding.scalars)).cast(
        "array<double>"
    )
    return concat(scalars, encoding.indicator_array().cast("array<double>"))


def _read_tree(node) -> Tree:
    """Convert the subtree rooted at an MLlib JVM node to a ``Tree``."""
    if node.getClass().getSimpleName() == "LeafNode":
        return node.prediction()
    split = node.split()
    return [
        split.featureIndex(),
        split.threshold(),
        _read_tree(node.leftChild()),
        _read_tree(node.rightChild()),
    ]


def _tree_sql(tree: Tree) -> str:
    if not isinstance(tree, list):
        return double_literal(tree)
    feature, threshold, left, right = tree
    return f"if({_VALUES}[{feature}] <= {double_literal(threshold)}, {_tree_sql(left)}, {_tree_sql(right)})"


@dataclass(frozen=True)
class WeightedMedianPredictor(Predictor):
    """Predicts the weighted median of an ensemble of shallow trees, evaluated as column expressions."""

    trees: Sequence[Tree]
    votes: Sequence[float]
    feature_importances: Sequence[float]

    kind = "median_of_trees"

    def apply(self, encoded: DataFrame, encoding: Encoding, output: str) -> DataFrame:
        weighted_predictions = (
            f"struct({_tree_sql(tree)} AS value, {double_literal(tree_weight)} AS votes)"
            for tree, tree_weight in zip(self.trees, self.votes)
        )
        median = f"""
            aggregate(
                sort_array(array({", ".join(weighted_predictions)})),
                struct(0D AS value, 0D AS votes),
                (so_far, ballot) -> if(
                    so_far.votes >= {double_literal(sum(self.votes) / 2)},
                    so_far,
                    struct(ballot.value AS value, so_far.votes + ballot.votes AS votes))
            ).value"""
        return (
            encoded.withColumn(_VALUES, _feature_array(encoding))
            .withColumn(output, expr(median))
            .drop(_VALUES)
        )

    def importances(self, encoding: Encoding) -> list[float]:
        return list(self.feature_importances)


@dataclass(frozen=True)
class AdaBoost(Learner):
    """AdaBoost regressor. Each stage fits a tree and down-weights the rows that it predicts well.

    Boosting stops early on a perfect fit, or when a tree's weighted mean loss reaches 0.5. Every feature is
    discretised into at most ``max_bins`` bins.
    """

    n_trees: int = 50
    learning_rate: float = 1.0
    max_depth: int = 3
    max_bins: int = 128

    search_space = {
        "n_trees": integer_range(50, 300),
        "learning_rate": Interval(0.001, 2.0, logarithmic=True),
    }
    standardise = False

    def fit(self, training: TrainingSet, seed: int) -> WeightedMedianPredictor:
        regressor = DecisionTreeRegressor(
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            weightCol="weight",
            seed=seed,
        )
        df = training.shards.select(
            LABEL, _feature_array(training.encoding).alias(_VALUES)
        )
        df = df.withColumns({FEATURES: array_to_vector(_VALUES), "weight": lit(1.0)})
        stages = []
        for stage in range(self.n_trees):
            if stage % _STAGES_PER_CHECKPOINT == 0:
                df = truncate_lineage(df)
            model = regressor.fit(df)
            tree = _read_tree(model._java_obj.rootNode())
            importances = model.featureImportances.toArray()
            error_sql = f"abs({_tree_sql(tree)} - {LABEL})"
            stats = df.selectExpr(
                f"max({error_sql})",
                f"sum(weight * {error_sql}) / sum(weight)",
                "avg(weight)",
            )
            max_error, mean_error, mean_weight = stats.first()
            loss = mean_error / max_error if max_error else 0.0
            if loss >= 0.5 and stages:
                break
            if not 0 < loss < 0.5:
                stages.append((tree, 1.0, importances))
                break
            tree_weight = self.learning_rate * math.log((1 - loss) / loss)
            stages.append((tree, tree_weight, importances))
            multiplier_sql = f"exp({double_literal(tree_weight)} * ({error_sql} / {double_literal(max_error)} - 1))"
            df = df.withColumn(
                "weight",
                expr(f"weight / {double_literal(mean_weight)} * {multiplier_sql}"),
            )
        trees, weights, importances = zip(*stages)
        return WeightedMedianPredictor(
            trees, weights, np.average(importances, axis=0, weights=weights).tolist()
        )
