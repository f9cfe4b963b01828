"""Cross-validation and hyperparameter search, with encoders refitted per fold to prevent data leakage."""

import statistics
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import batched, product

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, get, lit

from staygauge.columns import RATING
from staygauge.concurrency import map_concurrently
from staygauge.functions.expressions import constant_array
from staygauge.models.base import Learner
from staygauge.models.forest import RandomForest
from staygauge.models.model import Model, fit_model, fit_models
from staygauge.models.problems import Problem
from staygauge.models.search import sample_trials
from staygauge.models.training_set import TrainingSet
from staygauge.operators import evaluation
from staygauge.operators.encoder_fitting import fit_fold_encodings
from staygauge.operators.encoding import Encoding
from staygauge.operators.splitting import FOLD_COLUMN, SPLIT_COLUMN, contiguous_fold_id
from staygauge.sources.tables import create_small_table


@dataclass(frozen=True)
class FoldScores:
    """Per-fold scores. The mean and population standard deviation are None if any fold couldn't be scored."""

    scores: Sequence[float | None]

    @property
    def mean(self) -> float | None:
        return (
            statistics.fmean(self.scores)
            if self.scores and None not in self.scores
            else None
        )

    @property
    def deviation(self) -> float | None:
        return None if self.mean is None else statistics.pstdev(self.scores)


def best_score_index(
    scores: Sequence[float | None], higher_is_better: bool = False
) -> int:
    """Return the index of the best score (the first if tied), or 0 if all scores are None."""
    valid_scores = [score for score in scores if score is not None]
    return (
        list(scores).index((max if higher_is_better else min)(valid_scores))
        if valid_scores
        else 0
    )


def evaluate_against_mean(predictions: DataFrame, train_mean: float | None) -> Row:
    """Return the ``regression_report`` for test rows with a ``prediction``, using the training mean as the baseline."""
    test_df = predictions.select(lit("test").alias(SPLIT_COLUMN), RATING, "prediction")
    baseline_df = create_small_table(
        predictions.sparkSession,
        [("train", train_mean)],
        f"{SPLIT_COLUMN} string, {RATING} double",
    )
    return evaluation.regression_report(
        test_df.unionByName(baseline_df, allowMissingColumns=True), RATING
    ).first()


def evaluate_holdout(model: Model, test_df: DataFrame) -> Row:
    """Return a rating model's ``regression_report`` on the test set, using its training mean as the baseline."""
    return evaluate_against_mean(
        model.predict(test_df, "prediction"), model.encoding.label.mean
    )


@dataclass(frozen=True)
class SearchResult:
    settings: Sequence[dict]
    scores: Sequence[FoldScores]
    best: int
    best_learner: Learner

    def report(self) -> dict:
        return {
            "best_params": self.settings[self.best],
            "best_cv_score": self.scores[self.best].mean,
            "n_trials": len(self.settings),
            "trials": [
                {**params, "cv_score": scores.mean}
                for params, scores in zip(self.settings, self.scores)
            ],
        }


class CrossValidation:
    """Labelled rows with a ``cv_fold`` column, and the training and validation sets for each fold."""

    def __init__(
        self,
        rows: DataFrame,
        problem: Problem,
        encodings: Sequence[Encoding],
        seed: int = 42,
    ):
        self.rows = rows
        self.problem = problem
        self.encodings = encodings
        self.seed = seed
        self.folds = range(len(encodings) - 1)
        label = problem.label
        transform = problem.target_transform
        self._whole = TrainingSet(rows, encodings[-1], label, transform)
        self._without = [
            TrainingSet(
                rows.where(col(FOLD_COLUMN) != k), encodings[k], label, transform
            )
            for k in self.folds
        ]
        self._held_out = [
            TrainingSet(rows.where(col(FOLD_COLUMN) == k), encodings[k], label)
            for k in self.folds
        ]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        problem: Problem,
        learner: Learner,
        folds: int,
        seed: int = 42,
    ) -> "CrossValidation":
        """Fit the encodings that the learner needs, for rows already assigned to folds."""
        if folds == 1:
            raise ValueError("Cross-validation needs at least two folds")
        spec = problem.feature_spec(rows, learner)
        return cls(
            rows, problem, fit_fold_encodings(rows, spec, problem.label, folds), seed
        )

    @classmethod
    def in_load_order(
        cls,
        processed: DataFrame,
        problem: Problem,
        learner: Learner,
        folds: int = 5,
        seed: int = 42,
    ) -> "CrossValidation":
        """Like ``of``, but first assign a processed table's labelled rows to unshuffled folds."""
        labelled = problem.labelled(processed)
        fold = contiguous_fold_id(labelled, folds, problem.stratify_by)
        return cls.of(
            labelled.withColumn(FOLD_COLUMN, fold), problem, learner, folds, seed
        )

    @property
    def n_rows(self) -> int:
        return self.encodings[-1].label.n_rows

    def restricted_to(self, columns: Iterable[str]) -> "CrossValidation":
        selected = list(columns)
        encodings = [encoding.restricted_to(selected) for encoding in self.encodings]
        restricted = CrossValidation(self.rows, self.problem, encodings, self.seed)
        restricted._whole = self._whole.restricted_to(selected)
        restricted._without = [
            training.restricted_to(selected) for training in self._without
        ]
        restricted._held_out = [
            held_out.restricted_to(selected) for held_out in self._held_out
        ]
        return restricted

    def fit(self, learner: Learner, held_out_fold: int | None = None) -> Model:
        """Train on all rows, or on all but one fold."""
        training = (
            self._whole if held_out_fold is None else self._without[held_out_fold]
        )
        return fit_model(learner, training, self.seed, self.problem.output)

    def predict_fold(self, learner: Learner, fold: int, output_col: str) -> DataFrame:
        """Return the fold's rows with out-of-fold predictions."""
        return self.fit(learner, fold).predict(self._held_out[fold].rows, output_col)

    def _score_folds(self, learner: Learner) -> FoldScores:
        models = fit_models(learner, self._without, self.seed, self.problem.output)
        pairs = zip(models, self._held_out)
        return FoldScores(
            map_concurrently(
                self.rows.sparkSession, lambda pair: self.problem.score(*pair), pairs
            )
        )

    def _score_forest(self, forest: RandomForest, fold: int) -> float | None:
        training = self._without[fold]
        held_out = self._held_out[fold]
        output_col = self.problem.output
        if not training.is_learnable:
            return self.problem.score(self.fit(forest, fold), held_out)
        predictions = forest.predict_held_out(training, held_out, self.seed, output_col)
        return self.problem.score_column(
            predictions.withColumn(output_col, training.transform.inverse(output_col)),
            output_col,
        )

    def score(self, learners: Sequence[Learner]) -> list[FoldScores]:
        """Score every learner on every fold. A learner's folds are fitted together.

        Forests are scored without retaining the models, so one can start while another's last folds are still training.
        """
        if not (
            self.folds
            and all(isinstance(learner, RandomForest) for learner in learners)
        ):
            return [self._score_folds(learner) for learner in learners]
        pairs = product(learners, self.folds)
        scores = map_concurrently(
            self.rows.sparkSession, lambda pair: self._score_forest(*pair), pairs
        )
        return [
            FoldScores(list(learner_scores))
            for learner_scores in batched(scores, len(self.folds))
        ]

    def mean_baselines(self) -> list[tuple[int, float | None]]:
        """Return each fold's row count and the baseline RMSE from predicting the other folds' mean label."""
        means = constant_array(
            (encoding.label.mean for encoding in self.encodings), "double"
        )
        rmse_expr = evaluation.root_mean_square(
            col(self.problem.label) - get(means, FOLD_COLUMN)
        )
        by_fold = self.rows.groupBy(FOLD_COLUMN).agg(count("*"), rmse_expr)
        baselines = {fold: (n_rows, rmse) for fold, n_rows, rmse in by_fold.collect()}
        return [baselines.get(fold, (0, None)) for fold in self.folds]

    def search(self, learner: Learner, trials: int = 20) -> SearchResult:
        """Sample hyperparameters from the learner's search space and select the trial with the best mean score."""
        if not self.folds:
            raise ValueError("A parameter search needs cross-validation folds")
        trial_params = sample_trials(learner.search_space, trials, self.seed)
        learners = [replace(learner, **params) for params in trial_params]
        scores = self.score(learners)
        best_idx = best_score_index(
            [score.mean for score in scores], self.problem.higher_is_better
        )
        return SearchResult(trial_params, scores, best_idx, learners[best_idx])
