"""The regression and classification problems, and the model types available for each."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staygauge.columns import RATING, TARGET_ENCODED_COLUMNS, feature_columns
from staygauge.functions.ratings import EXCELLENT_THRESHOLD, is_excellent
from staygauge.models.adaboost import AdaBoost
from staygauge.models.base import Learner
from staygauge.models.boosting import (
    BoostedClassifier,
    GradientBoosting,
    HistogramBoosting,
)
from staygauge.models.forest import ExtraTrees, ForestClassifier, RandomForest
from staygauge.models.linear import (
    MAX_GRAM_FEATURES,
    ElasticNet,
    LinearPredictor,
    Logistic,
    Ridge,
)
from staygauge.models.model import Model, fit_model
from staygauge.models.network import Network
from staygauge.models.training_set import TrainingSet
from staygauge.operators import evaluation
from staygauge.operators.encoder_fitting import FeatureSpec, fit_encoding
from staygauge.operators.splitting import FOLD_COLUMN, SPLIT_COLUMN
from staygauge.sources.workspace import cached


class Problem(ABC):
    """Base class defining a prediction problem's label, feature columns and evaluation metric."""

    label: str
    output: str
    model_types: Mapping[str, Learner]
    stratify_by: str | None
    higher_is_better: bool
    exclude: Sequence[str]
    target_encode: Sequence[str]
    target_transform: str

    def labelled(self, processed_df: DataFrame) -> DataFrame:
        """Return the rated, processed rows with the label column."""
        return processed_df

    @abstractmethod
    def score_column(self, scored_df: DataFrame, column: str) -> float | None:
        """Evaluate a prediction column against the label. Return None if the metric is undefined for these rows."""

    def score(self, model: Model, holdout: TrainingSet) -> float | None:
        """Evaluate the model on a holdout set."""
        return self.score_column(model.predict(holdout.rows), self.output)

    def learner(
        self, model_type: str, params: Mapping[str, object] | None = None
    ) -> Learner:
        """Return the learner for ``model_type``, with ``params`` overriding its default hyperparameters."""
        if model_type not in self.model_types:
            raise ValueError(
                f"Unknown model type {model_type!r}; choose from {', '.join(self.model_types)}"
            )
        default_learner = self.model_types[model_type]
        valid_params = [field.name for field in fields(default_learner)]
        unknown_params = [name for name in params or {} if name not in valid_params]
        if unknown_params:
            raise ValueError(
                f"{model_type} has no setting {unknown_params[0]!r}; it has {', '.join(valid_params)}"
            )
        return replace(default_learner, **(params or {}))

    def feature_spec(self, labelled_df: DataFrame, learner: Learner) -> FeatureSpec:
        features = feature_columns(
            labelled_df.columns, (*self.exclude, self.label, SPLIT_COLUMN, FOLD_COLUMN)
        )
        return FeatureSpec.by_type(
            labelled_df,
            features,
            self.target_encode,
            standardise=learner.standardise,
            bins=learner.bins,
        )

    def fit(self, labelled_df: DataFrame, learner: Learner, seed: int = 42) -> Model:
        """Fit the encoding and the model on all the given rows."""
        encoding = fit_encoding(
            labelled_df, self.feature_spec(labelled_df, learner), self.label
        )
        training = TrainingSet(labelled_df, encoding, self.label, self.target_transform)
        return fit_model(learner, training, seed, self.output)


@dataclass(frozen=True)
class RatingRegression(Problem):
    """Predict the rating, evaluated by RMSE on the original rating scale."""

    exclude: Sequence[str] = ()
    target_encode: Sequence[str] = (*TARGET_ENCODED_COLUMNS, "geo_cluster")
    target_transform: str = "none"

    label = RATING
    output = "prediction"
    stratify_by = None
    higher_is_better = False
    model_types = {
        "ridge": Ridge(),
        "elasticnet": ElasticNet(),
        "random_forest": RandomForest(),
        "extra_trees": ExtraTrees(),
        "gradient_boosting": GradientBoosting(),
        "hist_gradient_boosting": HistogramBoosting(),
        "adaboost": AdaBoost(),
        "mlp": Network(),
    }

    def score(self, model: Model, holdout: TrainingSet) -> float | None:
        is_plain_linear = (
            isinstance(model.predictor, LinearPredictor)
            and self.target_transform == "none"
        )
        if is_plain_linear and len(model.encoding.feature_names) <= MAX_GRAM_FEATURES:
            return model.predictor.rmse(holdout.gram) if holdout.gram[0, 0] else None
        return super().score(model, holdout)

    def score_column(self, scored_df: DataFrame, column: str) -> float | None:
        return scored_df.agg(
            evaluation.root_mean_square(col(self.label) - col(column))
        ).first()[0]


@dataclass(frozen=True)
class ExcellentClassification(Problem):
    """Predict whether the rating reaches the threshold, evaluated by ROC AUC.

    The city column is excluded by default so that the classifier generalises to other cities.
    """

    threshold: float = EXCELLENT_THRESHOLD
    exclude: Sequence[str] = ("city",)
    target_encode: Sequence[str] = ()

    label = "excellent"
    output = "probability"
    stratify_by = "excellent"
    higher_is_better = True
    target_transform = "none"
    model_types = {
        "logistic": Logistic(),
        "random_forest": ForestClassifier(),
        "gradient_boosting": BoostedClassifier(),
    }

    def labelled(self, processed_df: DataFrame) -> DataFrame:
        return processed_df.withColumn(self.label, is_excellent(RATING, self.threshold))

    def score_column(self, scored_df: DataFrame, column: str) -> float | None:
        with cached(scored_df.select(self.label, column)) as predictions_df:
            return evaluation.roc_auc(predictions_df, self.label, column).first().auc
