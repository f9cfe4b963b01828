"""A trained model: encoding, predictor and target transform, saved and loaded as one artifact."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from staygauge.models.adaboost import WeightedMedianPredictor
from staygauge.models.base import Learner, Predictor
from staygauge.models.boosting import BoostedPredictor
from staygauge.models.forest_scoring import ForestPredictor
from staygauge.models.linear import LinearPredictor
from staygauge.models.network import NetworkPredictor
from staygauge.models.training_set import TrainingSet
from staygauge.operators.encoding import Encoding, code_column
from staygauge.operators.target_transforms import (
    FormulaTransform,
    TargetTransform,
    transform_from_document,
)
from staygauge.sources import storage


@dataclass(frozen=True)
class ConstantPredictor(Predictor):
    """Fallback for degenerate training sets. Predicts the mean label, or null if the training set was empty."""

    value: float | None

    kind = "constant"

    def apply(
        self, encoded_df: DataFrame, encoding: Encoding, output: str
    ) -> DataFrame:
        return encoded_df.withColumn(output, lit(self.value).cast("double"))


_PREDICTORS = {
    predictor.kind: predictor
    for predictor in (
        ConstantPredictor,
        LinearPredictor,
        ForestPredictor,
        BoostedPredictor,
        WeightedMedianPredictor,
        NetworkPredictor,
    )
}


@dataclass(frozen=True)
class Model:
    """A trained model.

    ``output`` names the column that ``predict`` adds: 'prediction' for ratings, 'probability' for classification.
    """

    encoding: Encoding
    predictor: Predictor
    transform: TargetTransform = FormulaTransform()
    output: str = "prediction"

    def predict_encoded(
        self, encoded_df: DataFrame, output: str, *drop_cols: str
    ) -> DataFrame:
        scored_df = self.predictor.apply_and_drop(
            encoded_df.drop(output), self.encoding, output, *drop_cols
        )
        return scored_df.withColumn(output, self.transform.inverse(output))

    def predict(self, df: DataFrame, output: str | None = None) -> DataFrame:
        """Add the output column to a batch or streaming DataFrame. Missing input columns are treated as null."""
        encoded_cols = map(code_column, self.encoding.columns)
        return self.predict_encoded(
            self.encoding.encode(df), output or self.output, *encoded_cols
        )

    def top_features(self, top: int = 20) -> dict[str, float]:
        """Return the top encoded features by descending importance, or an empty dict if the model type has none."""
        importances = zip(
            self.encoding.feature_names, self.predictor.importances(self.encoding) or []
        )
        return dict(sorted(importances, key=lambda entry: (-entry[1], entry[0]))[:top])

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model artifact. Metadata is written last, so an interrupted first save can't be loaded."""
        self.encoding.save(spark, folder)
        metadata = {
            "kind": self.predictor.kind,
            "output": self.output,
            "predictor": self.predictor.save(spark, folder),
            "target_transform": asdict(self.transform),
        }
        storage.write_json(spark, f"{folder}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Model":
        metadata = storage.read_json(spark, f"{folder}/model.json", "saved model")
        return cls(
            Encoding.load(spark, folder),
            _PREDICTORS[metadata["kind"]].load(spark, folder, metadata["predictor"]),
            transform_from_document(metadata["target_transform"]),
            metadata["output"],
        )


def fit_models(
    learner: Learner,
    training_sets: Sequence[TrainingSet],
    seed: int = 42,
    output: str = "prediction",
) -> list[Model]:
    """Fit one model per training set, using a constant predictor for sets with no features or only one label value."""
    trainable_sets = [dataset for dataset in training_sets if dataset.is_learnable]
    predictors = (
        dict(zip(trainable_sets, learner.fit_together(trainable_sets, seed)))
        if trainable_sets
        else {}
    )
    return [
        (
            Model(dataset.encoding, predictors[dataset], dataset.transform, output)
            if dataset in predictors
            else Model(
                dataset.encoding,
                ConstantPredictor(dataset.encoding.label.mean),
                output=output,
            )
        )
        for dataset in training_sets
    ]


def fit_model(
    learner: Learner,
    training_set: TrainingSet,
    seed: int = 42,
    output: str = "prediction",
) -> Model:
    return fit_models(learner, [training_set], seed, output)[0]
