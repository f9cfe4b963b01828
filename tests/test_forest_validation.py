"""Test that forest cross-validation matches fitted model scores without moving trees or shuffling rows per tree."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, pmod

from staygauge.models import forest
from staygauge.models.forest import ExtraTrees, RandomForest
from staygauge.models.problems import RatingRegression
from staygauge.models.validation import CrossValidation
from staygauge.operators.splitting import FOLD_COLUMN
from tests import brute_force


@pytest.fixture(scope="module")
def validation(spark):
    listings = brute_force.make_synthetic_listings(1_200).drop(
        columns=["price", "log_price"]
    )
    df = spark.createDataFrame(pa.Table.from_pandas(listings)).withColumn(
        FOLD_COLUMN, pmod("row_id", lit(2))
    )
    # Duplicate some rows, including their keys.
    df = df.union(df.where("row_id % 7 = 0")).coalesce(2)
    return CrossValidation.of(
        df, RatingRegression(target_encode=()), RandomForest(max_bins=131), folds=2
    )


@pytest.mark.parametrize(
    "learner",
    [
        RandomForest(n_trees=8, min_leaf_rows=1, feature_share=0.9, max_bins=131),
        RandomForest(n_trees=5, max_depth=4, task_rows=120),
        ExtraTrees(n_trees=4, max_depth=6),
        RandomForest(n_trees=3, max_depth=1),
    ],
)
def test_fold_scores_match_fitted_forests_without_storing_subtrees(
    validation, monkeypatch, learner
):
    fold_predictions = (
        validation.predict_fold(learner, fold, "prediction")
        for fold in validation.folds
    )
    expected = [
        validation.problem.score_column(df, "prediction") for df in fold_predictions
    ]
    monkeypatch.setattr(forest, "_grow_packs", None)
    assert validation.score([learner])[0].scores == pytest.approx(expected, rel=1e-12)


def test_trees_with_same_top_splits_share_shuffled_rows(validation, monkeypatch):
    shuffle_bytes = []
    df_class = type(validation.rows)
    original_repartition = df_class.repartitionById

    def spy_repartition(self, *args):
        if "cells" in self.columns:
            shuffle_bytes.append(self.selectExpr("sum(length(cells))").first()[0])
        return original_repartition(self, *args)

    def measure_shuffle_bytes(n_trees: int) -> int:
        shuffle_bytes.clear()
        validation.score([RandomForest(n_trees, max_depth=4, feature_share=1.0)])
        return sum(shuffle_bytes)

    monkeypatch.setattr(df_class, "repartitionById", spy_repartition)
    assert 0 < measure_shuffle_bytes(200) < 4 * measure_shuffle_bytes(20)
