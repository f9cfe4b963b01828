"""A small feed-forward network for rating regression; MLlib only provides a classifier.

Training is data-parallel: in each epoch every partition runs mini-batch Adam over its own rows, starting from
the shared weights, and Spark averages the results weighted by row count. Tasks stream their rows and are stateless.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from staygauge.columns import ROW_ID
from staygauge.functions.expressions import hash_to_unit_interval
from staygauge.models.base import Learner, Predictor
from staygauge.models.design import DesignMatrix
from staygauge.models.search import Choice, Interval, integer_range
from staygauge.models.training_set import LABEL, TrainingSet
from staygauge.operators.array_sums import as_matrix, sum_over_partitions
from staygauge.operators.encoding import Encoding
from staygauge.sources.arrays import read_arrays, write_arrays
from staygauge.sources.workspace import cached

# Each activation function, paired with its derivative in terms of its output.
_ACTIVATIONS = {
    "relu": (lambda inputs: np.maximum(inputs, 0), lambda outputs: outputs > 0),
    "tanh": (np.tanh, lambda outputs: 1 - outputs * outputs),
}

# Adam's decay rates for the first and second moment estimates of the gradient (Kingma and Ba, 2015).
_MOMENTUM_DECAY = 0.9
_SECOND_MOMENT_DECAY = 0.999

_MIN_IMPROVEMENT = 1e-4

# Flush-to-zero threshold. A dead unit's state decays towards subnormal floats, which are many times slower to process.
_NEGLIGIBLE = 1e-80


def parse_layers(layers: str | int | Sequence[int]) -> tuple[int, ...]:
    """Parse hidden layer sizes from an integer, a sequence or a string such as '100,50'."""
    sizes = tuple(
        map(int, str(layers).split(",") if isinstance(layers, (str, int)) else layers)
    )
    if not sizes or min(sizes) < 1:
        raise ValueError(f"Hidden layers need at least one unit each, got {layers!r}")
    return sizes


@dataclass(frozen=True)
class NetworkPredictor(Predictor):
    """Feed-forward network predictor. ``weights`` concatenates one flattened matrix per layer, with the bias as
    its last row. The raw network output is on the standardised label scale."""

    weights: np.ndarray
    layer_sizes: Sequence[int]
    activation: str
    label_mean: float
    label_deviation: float

    kind = "network"

    @cached_property
    def _layers(self) -> list[np.ndarray]:
        """Per-layer weight matrices. These are views of ``weights``, so they reflect in-place updates."""
        shapes = [
            (fan_in + 1, fan_out) for fan_in, fan_out in pairwise(self.layer_sizes)
        ]
        end_offsets = np.cumsum([n_rows * n_cols for n_rows, n_cols in shapes])
        return [
            flat.reshape(shape)
            for flat, shape in zip(np.split(self.weights, end_offsets[:-1]), shapes)
        ]

    def signals(self, features: np.ndarray) -> list[np.ndarray]:
        """Run a forward pass and return the input followed by each layer's output."""
        layers, activations = self._layers, [features]
        for layer in layers:
            pre_activation = activations[-1] @ layer[:-1] + layer[-1]
            activations.append(
                pre_activation
                if layer is layers[-1]
                else _ACTIVATIONS[self.activation][0](pre_activation)
            )
        return activations

    def gradient(
        self, features: np.ndarray, targets: np.ndarray, penalty: float
    ) -> np.ndarray:
        """Compute the gradient of half the mean squared error plus the L2 penalty by backpropagation."""
        activations = self.signals(features)
        gradients = []
        delta = activations[-1] - targets[:, None]
        for layer, inputs in zip(reversed(self._layers), reversed(activations[:-1])):
            gradients[:0] = [
                (inputs.T @ delta + penalty * layer[:-1]).ravel(),
                delta.sum(axis=0),
            ]
            if inputs is not features:
                delta = delta @ layer[:-1].T * _ACTIVATIONS[self.activation][1](inputs)
        return np.concatenate(gradients) / len(targets)

    def apply(
        self, encoded_df: DataFrame, encoding: Encoding, output: str
    ) -> DataFrame:
        indicator_counts = encoding.indicator_counts

        @arrow_udf("double")
        def predict(*codes: pa.Array) -> pa.Array:
            standardised = self.signals(
                DesignMatrix(as_matrix(codes), indicator_counts).features()
            )[-1][:, 0]
            # Round so identical rows get identical predictions: matmul error varies with a row's position in the batch.
            return pa.array(
                np.round(self.label_mean + self.label_deviation * standardised, 9)
            )

        return encoded_df.withColumn(output, predict(*encoding.code_columns))

    def save(self, spark: SparkSession, folder: str) -> dict:
        write_arrays(spark, f"{folder}/weights", [self.weights])
        return {
            field.name: getattr(self, field.name)
            for field in fields(self)
            if field.name != "weights"
        }

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, metadata: dict
    ) -> "NetworkPredictor":
        return cls(*read_arrays(spark, f"{folder}/weights"), **metadata)


@dataclass
class _Progress:
    """Training state: the network, Adam's first and second moment estimates, and the step count."""

    network: NetworkPredictor
    momentum: np.ndarray
    squares: np.ndarray
    steps: float

    def working_copy(self) -> "_Progress":
        """Return a copy that is safe to update in place, with negligible values flushed to zero."""
        state = (self.network.weights, self.momentum, self.squares)
        weights, momentum, second_moment = (
            np.where(np.abs(array) < _NEGLIGIBLE, 0.0, array) for array in state
        )
        return _Progress(
            replace(self.network, weights=weights), momentum, second_moment, self.steps
        )


@dataclass(frozen=True)
class Network(Learner):
    """MLP learner that stops early after ``patience`` epochs without improvement on a ``validation_share`` holdout."""

    hidden_layers: str | int | Sequence[int] = "100"
    activation: str = "relu"
    penalty: float = 0.0001
    learning_rate: float = 0.001
    batch_size: int = 32
    max_passes: int = 100
    patience: int = 5
    validation_share: float = 0.1

    search_space = {
        "hidden_layers": Choice(
            ("50", "100", "150", "100,50", "150,75", "100,50,25", "150,100,50")
        ),
        "activation": Choice(tuple(_ACTIVATIONS)),
        "penalty": Interval(0.00001, 0.1, logarithmic=True),
        "learning_rate": Interval(0.0001, 0.01, logarithmic=True),
        "batch_size": integer_range(32, 256),
    }

    def __post_init__(self):
        parse_layers(self.hidden_layers)
        if self.activation not in _ACTIVATIONS:
            raise ValueError(
                f"Unknown activation {self.activation!r}; choose from {', '.join(_ACTIVATIONS)}"
            )

    def _start(self, training: TrainingSet, seed: int) -> _Progress:
        """Initialise hidden layers with Glorot weights and the output layer with zeros, which predicts the mean."""
        rng = np.random.default_rng(seed)
        sizes = [
            len(training.encoding.feature_names),
            *parse_layers(self.hidden_layers),
        ]
        hidden_weights = [
            rng.uniform(-1, 1, (fan_in + 1) * fan_out)
            * math.sqrt(6 / (fan_in + fan_out))
            for fan_in, fan_out in pairwise(sizes)
        ]
        weights = np.concatenate([*hidden_weights, np.zeros(sizes[-1] + 1)])
        label_summary = training.label_summary
        network = NetworkPredictor(
            weights,
            [*sizes, 1],
            self.activation,
            label_summary.mean,
            label_summary.deviation,
        )
        return _Progress(network, np.zeros_like(weights), np.zeros_like(weights), 0.0)

    def _step(
        self, state: _Progress, features: np.ndarray, targets: np.ndarray
    ) -> None:
        """Apply one Adam update in place."""
        gradient = state.network.gradient(features, targets, self.penalty)
        weights = state.network.weights
        state.steps += 1
        state.momentum *= _MOMENTUM_DECAY
        state.momentum += (1 - _MOMENTUM_DECAY) * gradient
        state.squares *= _SECOND_MOMENT_DECAY
        state.squares += (1 - _SECOND_MOMENT_DECAY) * gradient * gradient
        step_size = (
            self.learning_rate
            * math.sqrt(1 - _SECOND_MOMENT_DECAY**state.steps)
            / (1 - _MOMENTUM_DECAY**state.steps)
        )
        weights -= step_size * state.momentum / (np.sqrt(state.squares) + 1e-8)

    def _run_pass(
        self,
        df: DataFrame,
        indicator_counts: Sequence[int],
        initial_state: _Progress,
        shuffle_seed: Sequence[int],
    ) -> tuple[_Progress, float | None]:
        """Run one epoch and return the updated state and the validation error of the network before the update."""

        def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            state = initial_state
            rng = np.random.default_rng(shuffle_seed)
            n_train = n_validation = squared_error = 0.0
            for batch in batches:
                values = as_matrix(batch.columns)
                is_validation = values[:, 0] > 0
                targets = values[:, 1]
                features = DesignMatrix(values[:, 2:], indicator_counts).features()
                errors = (
                    initial_state.network.signals(features[is_validation])[-1][:, 0]
                    - targets[is_validation]
                )
                n_validation = n_validation + len(errors)
                squared_error = squared_error + errors @ errors
                train_indices = rng.permutation(np.flatnonzero(~is_validation))
                state = state.working_copy()
                n_train = n_train + len(train_indices)
                for offset in range(0, len(train_indices), self.batch_size):
                    batch_indices = train_indices[offset : offset + self.batch_size]
                    self._step(state, features[batch_indices], targets[batch_indices])
            flat_state = np.concatenate(
                [[state.steps], state.network.weights, state.momentum, state.squares]
            )
            return np.concatenate(
                [[n_validation, squared_error, n_train], n_train * flat_state]
            )

        sums = sum_over_partitions(
            df, train_partition, (4 + 3 * len(initial_state.network.weights),)
        )
        n_validation, squared_error, n_train, steps = sums[:4]
        validation_error = squared_error / n_validation if n_validation else None
        if not n_train:
            return initial_state, validation_error
        weights, momentum, second_moment = np.split(sums[4:] / n_train, 3)
        averaged = _Progress(
            replace(initial_state.network, weights=weights),
            momentum,
            second_moment,
            steps / n_train,
        )
        return averaged, validation_error

    def _train(
        self,
        df: DataFrame,
        indicator_counts: Sequence[int],
        state: _Progress,
        seed: int,
    ) -> NetworkPredictor:
        """Train and return the network with the lowest validation error, or the last one if the holdout is empty."""
        best_network = state.network
        best_error = math.inf
        best_epoch = 0
        for epoch in range(self.max_passes):
            previous_network = state.network
            state, error = self._run_pass(df, indicator_counts, state, [seed, epoch])
            if error is None:
                best_network = state.network
            elif error < best_error - _MIN_IMPROVEMENT:
                best_network = previous_network
                best_error = error
                best_epoch = epoch
            elif epoch - best_epoch >= self.patience:
                break
        return best_network

    def fit(self, training: TrainingSet, seed: int) -> NetworkPredictor:
        label_summary = training.label_summary
        df = training.shards.select(
            (
                hash_to_unit_interval(xxhash64(lit("validation"), lit(seed), ROW_ID))
                < self.validation_share
            ).alias("aside"),
            ((col(LABEL) - label_summary.mean) / label_summary.deviation).alias(
                "target"
            ),
            *training.encoding.code_columns,
        )
        with cached(df):
            return self._train(
                df,
                training.encoding.indicator_counts,
                self._start(training, seed),
                seed,
            )
