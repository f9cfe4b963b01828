"""Abstract base classes for learners and fitted predictors."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession

from staygauge.concurrency import map_concurrently
from staygauge.models.search import Range
from staygauge.models.training_set import TrainingSet
from staygauge.operators.encoding import Encoding


class Predictor(ABC):
    """A fitted model that maps encoded feature columns to a scalar prediction.

    Subclasses are dataclasses; ``kind`` identifies the subclass in saved models.
    """

    kind: ClassVar[str]

    @abstractmethod
    def apply(self, encoded: DataFrame, encoding: Encoding, output: str) -> DataFrame:
        """Add the prediction column ``output`` to the encoded rows."""

    def apply_and_drop(
        self, encoded: DataFrame, encoding: Encoding, output: str, *drop_cols: str
    ) -> DataFrame:
        """Like ``apply``, but also drop ``drop_cols``. Predictors that materialize rows drop these columns first."""
        return self.apply(encoded, encoding, output).drop(*drop_cols)

    def importances(self, encoding: Encoding) -> list[float] | None:
        """Return each feature's fraction of the total error reduction, or None if the model doesn't support it."""
        return None

    def save(self, spark: SparkSession, path: str) -> dict:
        """Write any large artifacts under ``path`` and return the JSON metadata to pass to ``load``."""
        return asdict(self)

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict) -> Self:
        return cls(**metadata)


class Learner(ABC):
    """A training algorithm. Subclasses are frozen dataclasses whose fields are the hyperparameters."""

    search_space: ClassVar[Mapping[str, Range]]

    # Whether the encoding must standardise features. Tree models are scale-invariant.
    standardise: ClassVar[bool] = True

    @property
    def bins(self) -> int:
        """The number of quantile bins the encoding must provide for each numeric feature."""
        return 0

    @abstractmethod
    def fit(self, training: TrainingSet, seed: int) -> Predictor:
        """Fit a predictor. The training set must have at least one feature and two distinct labels."""

    def fit_together(
        self, datasets: Sequence[TrainingSet], seed: int
    ) -> list[Predictor]:
        """Fit on one or more training sets concurrently. Subclasses may override this to share passes over the data."""
        return map_concurrently(
            datasets[0].rows.sparkSession,
            lambda training: self.fit(training, seed),
            datasets,
        )
