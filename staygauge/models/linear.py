"""Ridge, elastic-net and logistic regression.

All three are solved from Gram matrices, which takes far fewer passes over the data than gradient descent. For least
squares, one pass covers any number of penalty settings. Very wide encodings fall back to MLlib.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import exp, expr, ifnull, lit

from staygauge.columns import ROW_ID
from staygauge.functions.expressions import sum_columns, constant_array, double_literal
from staygauge.models.base import Learner, Predictor
from staygauge.models.design import DesignMatrix
from staygauge.models.search import Choice, Interval
from staygauge.models.training_set import LABEL, TrainingSet
from staygauge.operators.array_sums import as_matrix, sum_over_partitions
from staygauge.operators.encoding import Encoding, code_column

# With more features than this, a Gram matrix costs more than MLlib's iterative solver.
MAX_GRAM_FEATURES = 1_024

_TOLERANCE = 1e-12
_LAST_STEP_GAIN = 1e-3


@dataclass(frozen=True)
class LinearPredictor(Predictor):
    """A linear model evaluated with native column expressions. With ``logistic``, it outputs a probability."""

    intercept: float
    coefficients: Sequence[float]
    logistic: bool = False

    kind = "linear"

    def apply(
        self, encoded_df: DataFrame, encoding: Encoding, output: str
    ) -> DataFrame:
        coef_iter = iter(self.coefficients)
        products = [
            f"{double_literal(next(coef_iter))} * {code_column(code.column)}"
            for code in encoding.scalars
        ]
        terms = [expr(" + ".join([double_literal(self.intercept), *products]))]
        for code in encoding.indicators:
            category_coefs = constant_array(
                [next(coef_iter) for _ in code.values], "double"
            )
            terms.append(ifnull(code.pick(category_coefs), lit(0.0)))
        total = sum_columns(terms)
        return encoded_df.withColumn(
            output, 1 / (1 + exp(-total)) if self.logistic else total
        )

    def rmse(self, gram: np.ndarray) -> float:
        """Compute the root mean squared error on the rows summarised by a ``TrainingSet.gram`` matrix."""
        residual_coefs = np.array([self.intercept, *self.coefficients, -1.0])
        return float(
            np.sqrt(max(residual_coefs @ gram @ residual_coefs, 0.0) / gram[0, 0])
        )


def _minimise_on_active_set(
    weights: np.ndarray, hessian: np.ndarray, linear_term: np.ndarray
) -> np.ndarray:
    """Minimise jointly over the non-zero weights, dropping any weight that reaches zero from the active set."""
    weights = weights.copy()
    while len(active := np.flatnonzero(weights)):
        step = np.linalg.lstsq(
            hessian[np.ix_(active, active)], (linear_term - hessian @ weights)[active]
        )[0]
        shrinkage = -step / weights[active]
        if shrinkage.max() <= 1:
            weights[active] += step
            break
        weights[active] += step / shrinkage.max()
        weights[active[shrinkage.argmax()]] = 0
    return weights


def minimise_quadratic(
    hessian: np.ndarray, linear_term: np.ndarray, l1: float, max_iterations: int
) -> np.ndarray:
    """Return the ``w`` that minimises ``w' hessian w / 2 - linear_term' w + l1 |w|``.

    Each coordinate descent sweep selects the active set of non-zero coefficients. Solving for those jointly then
    avoids the slow convergence that strongly correlated features would otherwise cause.
    """
    if l1 == 0:
        return np.linalg.lstsq(hessian, linear_term)[0]
    weights = np.zeros(len(linear_term))
    for _ in range(max_iterations):
        previous_weights = weights.copy()
        for i in np.flatnonzero(np.diag(hessian) > 0):
            residual_correlation = (
                linear_term[i] - hessian[i] @ weights + hessian[i, i] * weights[i]
            )
            weights[i] = (
                math.copysign(
                    max(abs(residual_correlation) - l1, 0.0), residual_correlation
                )
                / hessian[i, i]
            )
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
        weights = _minimise_on_active_set(
            weights, hessian, linear_term - l1 * np.sign(weights)
        )
    return weights


def _fit_least_squares(
    training_set: TrainingSet, l1: float, l2: float, max_iterations: int = 2_000
) -> LinearPredictor:
    """Minimise half the mean squared error plus ``l1 |w| + l2 w^2 / 2``, with an unpenalised intercept."""
    if len(training_set.encoding.feature_names) > MAX_GRAM_FEATURES:
        # MLlib divides the label by its sample standard deviation, which weakens the L2 penalty by that factor.
        label_stats = training_set.label_summary
        reg_param = (
            l1
            + l2
            * label_stats.deviation
            * (label_stats.n_rows / (label_stats.n_rows - 1)) ** 0.5
        )
        model = LinearRegression(
            solver="l-bfgs",
            standardization=False,
            regParam=reg_param,
            elasticNetParam=l1 / reg_param if l1 else 0.0,
            maxIter=max_iterations,
            tol=_TOLERANCE,
        ).fit(training_set.vectors)
        return LinearPredictor(model.intercept, model.coefficients.toArray().tolist())

    moments = training_set.gram / training_set.gram[0, 0]
    means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(means, means)
    hessian = covariance[:-1, :-1] + l2 * np.eye(len(means) - 1)
    has_variance = np.diag(covariance)[:-1] > _TOLERANCE * np.diag(moments)[1:-1]
    weights = np.where(
        has_variance,
        minimise_quadratic(hessian, covariance[:-1, -1], l1, max_iterations),
        0.0,
    )
    return LinearPredictor(float(means[-1] - weights @ means[:-1]), weights.tolist())


@dataclass(frozen=True)
class Ridge(Learner):
    """Minimises the sum of squared errors plus ``alpha`` times the sum of squared coefficients."""

    alpha: float = 1.0

    search_space = {"alpha": Interval(0.001, 100, logarithmic=True)}

    def fit(self, training_set: TrainingSet, seed: int) -> LinearPredictor:
        return _fit_least_squares(
            training_set, 0.0, self.alpha / training_set.encoding.label.n_rows
        )


@dataclass(frozen=True)
class ElasticNet(Learner):
    """Least squares with regularisation strength ``alpha``, split between L1 and L2 penalties by ``l1_ratio``."""

    alpha: float = 0.01
    l1_ratio: float = 0.5
    max_iterations: int = 2_000

    search_space = {
        "alpha": Interval(0.0001, 10, logarithmic=True),
        "l1_ratio": Interval(0, 1),
    }

    def fit(self, training_set: TrainingSet, seed: int) -> LinearPredictor:
        l1 = self.alpha * self.l1_ratio
        return _fit_least_squares(
            training_set, l1, self.alpha - l1, self.max_iterations
        )


def _logistic_derivatives(
    training_set: TrainingSet, terms: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the total logistic loss, gradient and Hessian at ``terms`` (intercept, coefficients...) in one pass."""
    indicator_counts = training_set.encoding.indicator_counts
    size = len(terms) + 1

    def sum_derivatives(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((size, size))
        for batch in batches:
            labels = batch[LABEL].to_numpy()
            design = DesignMatrix(as_matrix(batch.columns[1:]), indicator_counts)
            margins = design.times(terms)
            probabilities = (1 + np.tanh(margins / 2)) / 2
            sums[:-1, :-1] += np.tril(
                design.products(probabilities * (1 - probabilities))
            )
            sums[-1] += [
                *design.column_sums(probabilities - labels),
                np.sum(np.logaddexp(0, margins) - labels * margins),
            ]
        return sums

    sums = sum_over_partitions(
        training_set.encoded.drop(ROW_ID), sum_derivatives, (size, size)
    )
    return sums[-1, -1], sums[-1, :-1], sums[:-1, :-1] + np.tril(sums[:-1, :-1], -1).T


@dataclass(frozen=True)
class Logistic(Learner):
    """Minimises ``c_value`` times the total logistic loss plus half the sum of squared coefficients."""

    c_value: float = 1.0
    max_iterations: int = 1_000

    search_space = {"c_value": Choice((0.01, 0.1, 1.0, 10.0))}

    def _fit_by_newton(self, training_set: TrainingSet) -> np.ndarray:
        """Fit with Newton's method, halving any step that increases the loss. Takes about six passes over the data."""
        label_stats = training_set.encoding.label
        penalty = np.array(
            [0.0] + [1 / self.c_value] * len(training_set.encoding.feature_names)
        )
        weights = np.zeros(len(penalty))
        step = np.zeros(len(penalty))
        best_loss = math.inf
        weights[0] = math.log(label_stats.mean / (1 - label_stats.mean))
        for _ in range(self.max_iterations):
            candidate = weights + step
            loss, gradient, hessian = _logistic_derivatives(training_set, candidate)
            loss = loss + penalty @ candidate**2 / 2
            gradient = gradient + penalty * candidate
            if loss > best_loss * (1 + _TOLERANCE):
                step /= 2
                continue
            weights = candidate
            step = np.linalg.solve(hessian + np.diag(penalty), -gradient)
            best_loss = loss
            # Convergence is quadratic, so a step with such a small expected gain needs no extra pass to verify it.
            if -gradient @ step < _LAST_STEP_GAIN:
                return weights + step
        return weights

    def fit(self, training_set: TrainingSet, seed: int) -> LinearPredictor:
        if len(training_set.encoding.feature_names) <= MAX_GRAM_FEATURES:
            intercept, *coefficients = self._fit_by_newton(training_set).tolist()
            return LinearPredictor(intercept, coefficients, logistic=True)
        model = LogisticRegression(
            family="binomial",
            standardization=False,
            regParam=1 / (self.c_value * training_set.encoding.label.n_rows),
            maxIter=self.max_iterations,
            tol=1e-8,
        ).fit(training_set.vectors)
        return LinearPredictor(
            model.intercept, model.coefficients.toArray().tolist(), logistic=True
        )
