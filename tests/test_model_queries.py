"""Tests for the named training and scoring queries, using NumPy reference results or held-out metrics."""

import math

import numpy as np
import pandas as pd
import pytest

from staygauge.columns import RATING, SAFETY_FLAGS
from staygauge.functions.prompts import TEXT_SCORE_NAMES
from staygauge.functions.values import MISSING_MARKERS
from staygauge.jobs import score
from staygauge.jobs.retrain import ServingFiles
from staygauge.plans import scoring, streams, training
from staygauge.plans.cleaning_sql import PREPROCESS_LISTINGS_SQL
from staygauge.plans.enrichment_sql import (
    MERGE_TEXT_SCORES_SQL,
    PARSE_LLM_RESPONSES_SQL,
)
from staygauge.plans.scoring_sql import PREPARE_UPLOADS_SQL
from staygauge.session import temporary_settings
from staygauge.sources.workspace import OUTPUT_SETTING
from tests import brute_force
from tests.support import collect_as_pandas, pairwise_auc, read_document, rmse, run_sql

SCORE_COLUMNS = list(TEXT_SCORE_NAMES)


def _run_sql_sorted(tables_dir: str, statement: str, sort_key: str) -> pd.DataFrame:
    return (
        run_sql(tables_dir, statement)
        .to_pandas()
        .sort_values(sort_key, ignore_index=True)
    )


@pytest.fixture(scope="module")
def processed(data_dir):
    return _run_sql_sorted(data_dir, PREPROCESS_LISTINGS_SQL, "row_id")


@pytest.fixture(scope="module")
def with_scores(data_dir, processed):
    return processed.merge(
        run_sql(data_dir, MERGE_TEXT_SCORES_SQL).to_pandas().drop(columns="id"),
        on="row_id",
    )


@pytest.fixture(scope="module")
def prepared(data_dir):
    return _run_sql_sorted(data_dir, PREPARE_UPLOADS_SQL, "request_id")


@pytest.fixture(scope="module")
def uploads(data_dir):
    return _run_sql_sorted(
        data_dir, "SELECT DISTINCT * FROM listing_uploads", "request_id"
    )


@pytest.fixture(scope="module")
def forms(data_dir):
    forms_subquery = """(
        SELECT request.* REPLACE (
            centre.latitude::VARCHAR AS latitude, centre.longitude::VARCHAR AS longitude, '365' AS maximum_nights,
            nullif(host_response_time, 'Unknown') AS host_response_time)
        FROM listing_uploads AS request LEFT JOIN city_centers AS centre USING (city) WHERE channel = 'form')"""
    return _run_sql_sorted(
        data_dir,
        PREPARE_UPLOADS_SQL.replace("listing_uploads", forms_subquery),
        "request_id",
    )


@pytest.fixture(scope="module")
def replied(data_dir):
    calls_subquery = """(
        SELECT request_id AS call_id, response_text, 0 AS run_id, 0 AS listing_id, 0 AS input_tokens, 0 AS output_tokens
        FROM listing_uploads)"""
    return _run_sql_sorted(
        data_dir,
        PARSE_LLM_RESPONSES_SQL.replace("llm_calls", calls_subquery),
        "call_id",
    )


@pytest.fixture
def outputs(spark, tmp_path):
    with temporary_settings(spark, {OUTPUT_SETTING: str(tmp_path)}):
        yield tmp_path


def _bin_ratings(ratings: pd.Series) -> list[str]:
    labels = ["Below Average", "Good", "Very Good", "Excellent"]
    return pd.cut(
        ratings, [-np.inf, 4.0, 4.5, 4.8, np.inf], right=False, labels=labels
    ).tolist()


def _compute_cv_rmses(df: pd.DataFrame, *model_args) -> list[float]:
    folds = brute_force.make_contiguous_folds(df)
    return [
        rmse(
            validation[RATING],
            brute_force.linear_predictions(train, validation, *model_args),
        )
        for train, validation in folds
    ]


def test_ridge_coefficients(spark, data_dir, processed):
    intercept, weights = brute_force.ridge(
        brute_force.encode(processed, processed), processed[RATING]
    )
    actual = dict(training.ridge_rating_model(spark, data_dir).collect())
    assert actual == pytest.approx({**weights, "intercept": intercept}, abs=1e-8)


def test_elastic_net_predictions(spark, data_dir, processed):
    expected = brute_force.linear_predictions(
        processed, processed, brute_force.elastic_net, 0.01, 0.5
    )
    np.testing.assert_allclose(
        collect_as_pandas(
            training.elastic_net_rating(spark, data_dir), "row_id"
        ).prediction,
        expected,
    )


def test_logistic_probabilities(spark, data_dir, processed):
    actual = collect_as_pandas(training.logistic_excellent(spark, data_dir), "row_id")
    np.testing.assert_allclose(
        actual.probability,
        brute_force.logistic_probabilities(processed, processed),
        atol=1e-5,
    )
    assert actual.probability.mean() == pytest.approx(actual.excellent.mean())
    assert (actual.predicted == (actual.probability > 0.5)).all()


def test_scoring_includes_unrated_listings(spark, data_dir, processed, outputs):
    actual = collect_as_pandas(
        scoring.score_prepared_listings(spark, data_dir), "row_id"
    )
    expected = brute_force.linear_predictions(processed, processed)
    np.testing.assert_allclose(actual.dropna(subset=RATING).prediction, expected)
    assert actual[RATING].isna().any() and actual.prediction.notna().all()
    saved_predictions = pd.concat(
        map(pd.read_csv, outputs.glob("*/predictions.csv/part-*"))
    )
    assert saved_predictions.shape == (len(actual), processed.shape[1] + 1)


@pytest.mark.parametrize(
    "query", [scoring.score_raw_uploads, streams.stream_score_uploads]
)
def test_upload_predictions(spark, data_dir, processed, prepared, uploads, query):
    actual = collect_as_pandas(query(spark, data_dir), "request_id")
    assert actual.upload_id.equals(uploads.upload_id)
    np.testing.assert_allclose(
        actual.prediction, brute_force.linear_predictions(processed, prepared)
    )


def test_form_predictions(spark, data_dir, processed, forms):
    actual = collect_as_pandas(
        scoring.score_form_requests(spark, data_dir), "request_id"
    )
    form_columns = ["request_id", "latitude", "longitude", "host_response_time"]
    assert actual[form_columns].equals(forms[form_columns])
    np.testing.assert_allclose(
        actual.delta + processed[RATING].mean(),
        brute_force.linear_predictions(processed, forms),
    )
    assert actual.rating_category.tolist() == _bin_ratings(actual.prediction)


def test_upload_report_uses_llm_response_scores(
    spark, data_dir, with_scores, prepared, uploads, replied, outputs
):
    scores = {
        name: prepared[name].where(uploads.response_text.isna(), replied[name])
        for name in SCORE_COLUMNS
    }
    expected = prepared.assign(**scores)[uploads.channel == "file"]
    actual = collect_as_pandas(
        scoring.batch_scoring_report(spark, data_dir), "request_id"
    )
    np.testing.assert_array_equal(actual[SCORE_COLUMNS], expected[SCORE_COLUMNS])
    predictions = brute_force.linear_predictions(
        with_scores.drop(columns="enriched"), expected
    )
    np.testing.assert_allclose(actual.predicted_rating, predictions)
    aggregate_columns = {
        "size": "upload_rows",
        "mean": "upload_mean",
        "min": "upload_min",
        "max": "upload_max",
    }
    for agg_func, column in aggregate_columns.items():
        np.testing.assert_allclose(
            actual[column],
            actual.groupby("upload_id").predicted_rating.transform(agg_func),
        )

    def read_output(name: str) -> pd.DataFrame:
        return pd.concat(
            pd.read_csv(part_file, dtype=str)
            for part_file in outputs.glob(f"*/{name}.csv/part-*")
        )

    assert list(read_output("results").columns) == [
        *uploads.columns,
        "predicted_rating",
        "rating_category",
    ]
    assert read_output("predictions").shape == (len(actual), 1)
    assert (
        len(read_output("histogram")),
        read_output("histogram").n_rows.astype(int).sum(),
    ) == (30, len(actual))
    assert list(read_output("preview").columns[:2]) == [
        "predicted_rating",
        "rating_category",
    ]
    assert len(read_output("preview")) == min(100, len(actual))


def _get_train_test_split(
    predictions: pd.DataFrame, processed: pd.DataFrame
) -> tuple[pd.DataFrame, pd.DataFrame]:
    assert predictions.row_id.equals(processed.row_id)
    train, test = (
        predictions[predictions.data_split == split] for split in ("train", "test")
    )
    assert (len(test), len(train) + len(test)) == (
        math.ceil(len(predictions) / 5),
        len(predictions),
    )
    return train, test


@pytest.mark.parametrize(
    "query",
    [
        training.train_rating_model,
        training.extra_trees_rating,
        training.gradient_boosting_rating,
        training.hist_boosting_rating,
        training.mlp_rating,
    ],
)
def test_rating_models_beat_mean_baseline_and_report_metrics(
    spark, data_dir, processed, outputs, query
):
    train, test = _get_train_test_split(
        collect_as_pandas(query(spark, data_dir), "row_id"), processed
    )
    test_rmse = rmse(test.rating, test.prediction)
    baseline_rmse = rmse(test.rating, train.rating.mean())
    assert test_rmse <= 0.97 * baseline_rmse
    report = read_document(*outputs.glob("*/metrics.json"))
    metrics = report["metrics"]
    assert (metrics["test_rmse"], metrics["dummy_rmse"]) == pytest.approx(
        (test_rmse, baseline_rmse)
    )
    assert len(report["feature_importance"]) == (
        0 if query is training.mlp_rating else 20
    )
    if "cv_fold" in train:
        assert test.cv_fold.isna().all() and test.cv_prediction.isna().all()
        fold_rmses = [
            rmse(fold.rating, fold.cv_prediction)
            for _, fold in train.groupby("cv_fold")
        ]
        assert (metrics["cv_rmse_mean"], metrics["cv_rmse_std"]) == pytest.approx(
            (np.mean(fold_rmses), np.std(fold_rmses))
        )


def test_adaboost_predictions_correlate_with_ratings(spark, data_dir, processed):
    train, test = _get_train_test_split(
        collect_as_pandas(training.adaboost_rating(spark, data_dir), "row_id"),
        processed,
    )
    assert test.rating.corr(test.prediction) >= 0.1
    assert test.prediction.between(train.rating.min(), train.rating.max()).all()


@pytest.mark.parametrize(
    "query", [training.train_excellent_classifier, training.boosted_excellent]
)
def test_classifiers_beat_majority_baseline_and_report_metrics(
    spark, data_dir, processed, outputs, query
):
    train, test = _get_train_test_split(
        collect_as_pandas(query(spark, data_dir), "row_id"), processed
    )
    auc = pairwise_auc(test.excellent, test.probability)
    accuracy = (test.excellent == test.predicted).mean()
    assert (
        auc >= 0.65 and accuracy > (test.excellent == train.excellent.mode()[0]).mean()
    )
    metrics = read_document(*outputs.glob("*/metrics.json"))["metrics"]
    assert (metrics["test_auc"], metrics["test_accuracy"]) == pytest.approx(
        (auc, accuracy)
    )
    if "cv_fold" in train:
        fold_aucs = [
            pairwise_auc(fold.excellent, fold.cv_probability)
            for _, fold in train.groupby("cv_fold")
        ]
        assert metrics["cv_auc_mean"] == pytest.approx(np.mean(fold_aucs))


def test_end_to_end_metrics_are_consistent(spark, data_dir):
    summary = training.rating_end_to_end(spark, data_dir).first()
    assert (summary.n_predictions, summary.n_test) == (
        summary.final_rows,
        math.ceil(summary.final_rows / 5),
    )
    assert summary.prediction_mean == pytest.approx(summary.rating_mean, abs=0.03)
    assert summary.test_rmse < summary.dummy_rmse


def test_upload_text_is_scored_before_rating_prediction(
    spark, data_dir, with_scores, prepared, uploads, forms, replied
):
    texts = uploads[["name", "description", "host_about"]]
    is_form = uploads.channel == "form"
    has_text = (texts.notna() & ~texts.isin(MISSING_MARKERS)).any(axis=1)
    sent_to_llm = has_text.where(
        is_form,
        (has_text & (uploads.channel == "file"))
        .groupby(uploads.upload_id)
        .transform("any"),
    )
    defaults = dict(zip(SCORE_COLUMNS, [0.0, 3.0, 0.0, 3.0, 3.0]))
    expected = pd.concat([prepared[~is_form], forms.assign(**defaults)]).sort_values(
        "request_id", ignore_index=True
    )
    expected[SCORE_COLUMNS] = replied[SCORE_COLUMNS].where(
        sent_to_llm, expected[SCORE_COLUMNS], axis=0
    )
    is_file_or_form = uploads.channel.isin(["file", "form"])

    actual = collect_as_pandas(
        scoring.score_upload_texts(spark, data_dir), "request_id"
    )
    assert (
        actual.sent.tolist()
        == sent_to_llm[is_file_or_form].tolist()
        == actual.listing_block.notna().tolist()
    )
    assert (
        actual.parsed.tolist()
        == (replied.parsed & sent_to_llm)[is_file_or_form].tolist()
    )
    np.testing.assert_array_equal(
        actual[SCORE_COLUMNS], expected[SCORE_COLUMNS][is_file_or_form]
    )
    predictions = brute_force.linear_predictions(
        with_scores.drop(columns="enriched"), expected[is_file_or_form]
    )
    np.testing.assert_allclose(actual.predicted_rating, predictions)
    assert actual.rating_category.tolist() == _bin_ratings(actual.predicted_rating)


def test_saved_model_report_uses_original_test_split(
    spark, data_dir, processed, outputs
):
    actual = collect_as_pandas(training.saved_model_report(spark, data_dir), "row_id")
    is_test = processed.row_id.isin(actual.row_id)
    train = processed[~is_test]
    test = processed[is_test]
    assert (len(actual), actual.in_sample.sum()) == (
        math.ceil(len(processed) / 5),
        min(len(actual), 5_000),
    )
    np.testing.assert_allclose(
        actual.prediction, brute_force.linear_predictions(train, test)
    )
    assert (
        np.bincount(actual.bin_no).tolist()
        == np.histogram(actual.rating - actual.prediction, 50)[0].tolist()
    )
    expected = (
        rmse(actual.residual, 0),
        actual.residual.std(ddof=0),
        rmse(actual.rating, train[RATING].mean()),
    )
    np.testing.assert_allclose(
        actual[["test_rmse", "residual_std", "dummy_rmse"]], [expected] * len(actual)
    )
    assert read_document(*outputs.glob("*/metrics.json"))["metrics"][
        "test_rmse"
    ] == pytest.approx(expected[0])


def test_serving_model_beats_mean_baseline_and_scores_raw_uploads(
    spark, data_dir, processed, with_scores, outputs
):
    actual = collect_as_pandas(training.train_serving_model(spark, data_dir), "row_id")
    train, test = _get_train_test_split(actual, processed)
    assert rmse(test.rating, test.prediction) <= 0.97 * rmse(
        test.rating, train.rating.mean()
    )
    assert (
        actual[SCORE_COLUMNS].equals(with_scores[SCORE_COLUMNS])
        and (actual.price_missing == processed.price.isna()).all()
    )
    assert actual.geo_cluster.isna().equals(
        processed.latitude.isna() | processed.longitude.isna()
    )

    serving_files = ServingFiles.under(*outputs.glob("train_serving_model*"))
    expected_features = pd.read_parquet(f"{data_dir}/feature_template.parquet").feature
    assert sorted(read_document(serving_files.template)["columns"]) == sorted(
        expected_features
    )
    uploads_path = f"{data_dir}/listing_uploads.parquet"
    scored_df = score.score_raw(
        spark,
        serving_files.model,
        serving_files.template,
        uploads_path,
        f"{outputs}/out",
    )
    assert collect_as_pandas(scored_df).prediction.between(1, 6).all()


def test_all_extra_columns_are_used_as_features(spark, data_dir, outputs):
    actual = collect_as_pandas(training.train_on_all_columns(spark, data_dir))
    listings = pd.read_parquet(*outputs.glob("*/processed"))
    extra_columns = read_document(*outputs.glob("*/cleaning_summary.json"))[
        "further_columns"
    ]
    assert (
        extra_columns["availability_365"] == "numeric"
        and "text" in extra_columns.values()
    )
    assert (listings.shape, listings.columns[-1]) == (
        (actual.n_rows[0], 44 + len(extra_columns)),
        RATING,
    )
    assert set(extra_columns) < set(actual.source_column)
    intercept, weights = brute_force.ridge(
        brute_force.encode(listings, listings), listings[RATING]
    )
    assert dict(zip(actual.feature, actual.coefficient)) == pytest.approx(
        {**weights, "intercept": intercept}, abs=1e-7
    )
