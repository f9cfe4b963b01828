"""DuckDB SQL equivalents of the evaluation queries."""

from staygauge.plans import sql_fragments as sql
from staygauge.plans.sql_fragments import expand_template, finite

PREDICTION_LOG = f"""(
    SELECT DISTINCT prediction_id, model_id, city, data_split, scored_at, {finite("review_scores_rating")} AS rating,
        {expand_template(finite("@") + " AS @", ("prediction", "probability"))}
    FROM prediction_log)"""

PREDICTION_AGGREGATES = """count(*) AS n_predictions, min(prediction) AS prediction_min, max(prediction) AS prediction_max,
    avg(prediction) AS prediction_mean, stddev_samp(prediction) AS prediction_std"""

_RESIDUALS = f"""(
    SELECT *, rating - prediction AS residual FROM {PREDICTION_LOG}
    WHERE data_split = 'test' AND residual IS NOT NULL)"""

_CLASSIFIER_PREDICTIONS = f"""(
    SELECT *, rating >= 4.8 AS positive, probability > 0.5 AS said_yes FROM {PREDICTION_LOG}
    WHERE rating IS NOT NULL AND probability IS NOT NULL)"""

SUMMARIZE_PREDICTIONS_SQL = (
    f"SELECT model_id, {PREDICTION_AGGREGATES} FROM {PREDICTION_LOG} GROUP BY model_id"
)

MODEL_PERFORMANCE_REPORT_SQL = f"""
WITH trained AS (
    SELECT model_id, if(min(rating) = max(rating), min(rating), avg(rating)) AS train_mean
    FROM {PREDICTION_LOG} WHERE data_split = 'train' GROUP BY model_id)
SELECT model_id, count(*) AS n_test, sqrt(avg(residual ^ 2)) AS test_rmse, avg(abs(residual)) AS test_mae,
    CASE WHEN min(rating) < max(rating) THEN 1 - avg(residual ^ 2) / var_pop(rating) END AS test_r2,
    avg(residual) AS residual_mean, stddev_pop(residual) AS residual_std,
    sqrt(avg((rating - train_mean) ^ 2)) AS dummy_rmse,
    100 * (dummy_rmse - test_rmse) / nullif(dummy_rmse, 0) AS improvement_pct
FROM {_RESIDUALS} LEFT JOIN trained USING (model_id) GROUP BY model_id"""

RESIDUAL_HISTOGRAM_SQL = f"""
SELECT grp AS model_id, * EXCLUDE (grp)
FROM ({sql.histogram(f"SELECT model_id AS grp, residual AS x FROM {_RESIDUALS}")})"""

ERROR_BY_CITY_AND_CATEGORY_SQL = f"""
SELECT model_id, city, {sql.rating_category("rating")} AS rating_category, count(*) AS n_rows,
    avg(residual) AS residual_mean, avg(abs(residual)) AS mae, sqrt(avg(residual ^ 2)) AS rmse,
    count(*) FILTER ({sql.rating_category("rating")} = {sql.rating_category("prediction")}) AS n_same_category
FROM {_RESIDUALS} GROUP BY 1, 2, 3"""

CLASSIFICATION_METRICS_SQL = f"""
WITH tested AS (
    SELECT model_id,
        count(*) FILTER (NOT positive AND NOT said_yes) AS tn, count(*) FILTER (NOT positive AND said_yes) AS fp,
        count(*) FILTER (positive AND NOT said_yes) AS fn, count(*) FILTER (positive AND said_yes) AS tp
    FROM {_CLASSIFIER_PREDICTIONS} WHERE data_split = 'test' GROUP BY model_id),
trained AS (
    SELECT model_id, (avg(positive::INTEGER) > 0.5)::INTEGER AS majority_class
    FROM {_CLASSIFIER_PREDICTIONS} WHERE data_split = 'train' GROUP BY model_id)
SELECT tested.*, (tn + tp) / (tn + fp + fn + tp) AS test_accuracy,
    tp / greatest(tp + fp, 1) AS test_precision, tp / greatest(tp + fn, 1) AS test_recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS test_f1, majority_class,
    (CASE majority_class WHEN 1 THEN fn + tp WHEN 0 THEN tn + fp END) / (tn + fp + fn + tp) AS baseline_accuracy,
    100 * (test_accuracy - baseline_accuracy) / nullif(baseline_accuracy, 0) AS improvement_pct
FROM tested LEFT JOIN trained USING (model_id)"""

ROC_AUC_SQL = f"""
SELECT model_id, data_split, count(*) FILTER (positive) AS n_positive, count(*) FILTER (NOT positive) AS n_negative,
    (sum(mid_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM (
    SELECT *, (rank() OVER by_probability + count(*) OVER by_probability) / 2 AS mid_rank FROM {_CLASSIFIER_PREDICTIONS}
    WINDOW by_probability AS (PARTITION BY model_id, data_split ORDER BY probability))
GROUP BY model_id, data_split"""

_REPORTS = (
    f"(SELECT *, {sql.strict_json('report_json')} AS report FROM experiment_reports)"
)
_ERROR_METRICS = ("test_rmse", "test_mae", "test_r2", "dummy_rmse")

EXPERIMENT_LEADERBOARD_SQL = f"""
WITH members AS (
    SELECT *, {expand_template(sql.json_member("metrics", "'@'") + " AS @", ("model_type", *_ERROR_METRICS))}
    FROM (SELECT *, {sql.json_member("report", "'metrics'")} AS metrics FROM {_REPORTS})),
runs AS (
    SELECT experiment_id, {sql.json_text("model_type")} AS model_type, target_transform, feature_set,
        {expand_template(sql.json_number("@") + " AS @", _ERROR_METRICS)}
    FROM members),
best AS (
    SELECT model_type, target_transform, feature_set, count(*) OVER setup AS n_experiments,
        avg(test_rmse) OVER setup AS mean_test_rmse, experiment_id AS best_experiment_id, {", ".join(_ERROR_METRICS)},
        dummy_rmse - test_rmse AS rmse_gain
    FROM runs WHERE test_rmse IS NOT NULL
    WINDOW setup AS (PARTITION BY model_type, target_transform, feature_set)
    QUALIFY row_number() OVER (setup ORDER BY test_rmse, experiment_id) = 1)
SELECT *, row_number() OVER (ORDER BY test_rmse, best_experiment_id)::INTEGER AS place FROM best"""

TOP_FEATURE_IMPORTANCES_SQL = f"""
WITH names AS (
    SELECT experiment_id, importances, unnest(list_distinct(json_keys(importances))) AS raw_name
    FROM (SELECT *, {sql.json_member("report", "'feature_importance'")} AS importances FROM {_REPORTS})),
features AS (
    SELECT experiment_id, raw_name, {sql.json_number("value")} AS importance
    FROM (SELECT *, {sql.json_member("importances", "raw_name")} AS value FROM names))
SELECT experiment_id,
    row_number() OVER (PARTITION BY experiment_id ORDER BY importance DESC, raw_name)::INTEGER AS place, raw_name,
    replace(replace(replace(raw_name, 'num__', ''), 'target__', 'target_encoded_'), 'cat__', '') AS feature, importance
FROM features WHERE importance IS NOT NULL QUALIFY place <= 10"""
