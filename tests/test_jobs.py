"""End-to-end job tests that run CLI commands on synthetic export files."""

import json
import shlex

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from staygauge import cli
from staygauge.columns import RATING
from staygauge.jobs.diagnose import recommend_feature_action
from tests import brute_force
from tests.support import read_document

LISTINGS = brute_force.make_synthetic_listings(150)


@pytest.fixture(scope="module")
def run(spark):
    def run_command(command: str) -> None:
        cli.run_job(spark, cli.build_parser().parse_args(shlex.split(command)))

    return run_command


@pytest.fixture(scope="module")
def folder(run, tmp_path_factory):
    """Return the output directory of a pipeline run that was stopped after training and then resumed."""
    path = tmp_path_factory.mktemp("jobs")
    export = LISTINGS[["id", "city", RATING]].assign(
        amenities=[json.dumps(["Wifi"] * count) for count in LISTINGS.amenities_count],
        price=LISTINGS.price.map("${:,.2f}".format),
        latitude=LISTINGS.id % 3,
        longitude=0,
    )
    export.to_csv(path / "my city.csv", index=False)
    command = f"run-all '{path}/my city.csv' --output {path} --model-type ridge --trials 3 --folds 2"
    run(f"{command} --stages preprocess train")
    assert not (path / "predictions.csv").exists()
    run(f"{command} --stages predict summarize")
    return path


def _read_csv_output(path) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, sorted(path.glob("part-*"))), ignore_index=True)


def test_pipeline_stages_write_consistent_outputs(folder):
    predictions = _read_csv_output(folder / "predictions.csv")
    metrics = read_document(folder / "metrics.json")["metrics"]
    assert list(predictions.columns) == [
        *_read_csv_output(folder / "processed.csv").columns,
        "prediction",
    ]
    assert (metrics["n_trials"], metrics["n_test"]) == (3, 30)
    assert metrics["cv_rmse_mean"] == min(
        trial["cv_score"] for trial in metrics["trials"]
    )
    assert metrics["settings"] == metrics["best_params"]
    expected = predictions.prediction.agg(
        ["size", "min", "max", "mean", "std"]
    ).tolist()
    assert list(
        read_document(folder / "prediction_summary.json").values()
    ) == pytest.approx(expected)


def test_predict_preserves_raw_rows_and_adds_prediction(run, folder, tmp_path):
    (tmp_path / "mine.csv").write_text(
        'my.note,amenities_count,price\n"a, b",29,$120.00\nbare,,\nfew,1,\n'
    )
    model_args = f"--model {folder}/model --template {folder}/feature_template.json"
    run(f"predict {tmp_path}/mine.csv {model_args} --output {tmp_path}/scored.csv")
    scored = _read_csv_output(tmp_path / "scored.csv")
    assert scored.drop(columns="prediction").equals(pd.read_csv(tmp_path / "mine.csv"))
    assert scored.prediction.is_monotonic_decreasing
    run(f"report-uploads {tmp_path}/mine.csv {model_args} --output {tmp_path}/report")
    assert sorted(
        _read_csv_output(tmp_path / "report/predictions.csv").prediction
    ) == sorted(scored.prediction)
    with pytest.raises(FileNotFoundError, match="No feature template"):
        run(
            f"predict {tmp_path}/mine.csv --model {folder}/model --template {tmp_path}/lost.json --output {tmp_path}/x"
        )


def test_evaluate_uses_original_test_split(run, folder, tmp_path):
    evaluate_command = (
        f"evaluate {folder}/processed.csv --model {folder}/model --output {tmp_path}"
    )
    with pytest.raises(FileNotFoundError, match="No metrics file"):
        run(f"{evaluate_command} --metrics {tmp_path}/lost.json")
    run(f"{evaluate_command} --metrics {folder}/metrics.json")
    report = read_document(tmp_path / "report.json")
    assert report["metrics"] == read_document(folder / "metrics.json")["metrics"]
    assert report["errors"]["test_rmse"] == pytest.approx(
        report["metrics"]["test_rmse"]
    )
    assert _read_csv_output(tmp_path / "residual_histogram.csv").n_rows.sum() == 30
    assert len(_read_csv_output(tmp_path / "sampled_predictions.csv")) == 30


def test_leaderboard_skips_missing_and_corrupt_metrics_files(run, folder, tmp_path):
    (tmp_path / "cut off.json").write_text('{"metrics": {"test_rmse": 0.0')
    run(
        f"leaderboard {folder}/metrics.json '{tmp_path}/cut off.json' {tmp_path}/lost.json --output {tmp_path}/out"
    )
    (best,) = _read_csv_output(tmp_path / "out/leaderboard.csv").itertuples()
    assert (best.model_type, best.target_transform, best.feature_set, best.place) == (
        "ridge",
        "none",
        "lean",
        1,
    )
    assert best.path.endswith("/metrics.json")


def test_classify_applies_cli_threshold_and_hyperparameters(run, folder, tmp_path):
    classifier_args = (
        "--threshold 4.5 --set n_trees=5 --set max_depth=null --no-search --folds 0"
    )
    run(
        f"classify {folder}/processed.csv {classifier_args} --model {tmp_path}/model --metrics {tmp_path}/metrics.json"
    )
    metrics = read_document(tmp_path / "metrics.json")["metrics"]
    assert metrics["n_excellent"] == (LISTINGS[RATING] >= 4.5).sum()
    assert (
        metrics["settings"]["n_trees"],
        sum(metrics["confusion_matrix"].values()),
    ) == (5, 30)


def test_remaining_commands_run_on_small_export(
    run, folder, data_dir, tmp_path, capsys
):
    cleaning_args = f"--feature-set full --missing-indicators --strict --summary {tmp_path}/summary.json"
    run(f"preprocess '{folder}/my city.csv' {cleaning_args} --output {tmp_path}/full")
    run(f"template {tmp_path}/full --output {tmp_path}/template.json")
    assert {"has_pool", "price_missing"} <= set(
        read_document(tmp_path / "template.json")["columns"]
    )
    run(f"diagnose {tmp_path}/full --output {tmp_path}/diagnostics")
    assert (
        read_document(tmp_path / "diagnostics/summary.json")["top_features"][0][
            "feature"
        ]
        == "amenities_count"
    )
    run(f"select-features {folder}/processed.csv --output {tmp_path}/selection.json")
    assert (
        read_document(tmp_path / "selection.json")["best_features"][0]
        == "amenities_count"
    )
    run(f"compare {tmp_path}/full --model-type ridge")
    assert capsys.readouterr().out.count("|reflected_log") == 2
    run(f"train-on-exports '{folder}/my city.csv' --output {tmp_path}/all")
    assert (
        read_document(tmp_path / "all/cleaning_summary.json")["further_columns"] == {}
    )
    run(f"report-models {data_dir}/prediction_log.parquet --output {tmp_path}/models")
    assert len(_read_csv_output(tmp_path / "models/residual_histogram.csv")) > 0


def test_explore_writes_charts_only_for_available_columns(run, folder, tmp_path):
    run(f"explore {folder}/processed.csv --output {tmp_path}")
    assert not (tmp_path / "room_types.csv").exists()
    assert (
        _read_csv_output(tmp_path / "rating_histogram.csv").n_rows.sum()
        == len(_read_csv_output(tmp_path / "map_sample.csv"))
        == 150
    )
    assert _read_csv_output(tmp_path / "city_boxplot.csv").set_index(
        "city"
    ).q2.to_dict() == pytest.approx(LISTINGS.groupby("city")[RATING].median().to_dict())


def test_extend_adds_text_scores_and_geo_clusters(spark, run, folder, tmp_path, capsys):
    calls_df = spark.range(150).selectExpr(
        "id AS call_id",
        "id AS listing_id",
        """'{"accuracy_risk": 1}' AS response_text""",
        "1000000L AS input_tokens",
        "0L AS output_tokens",
        "string(null) AS error_text",
    )
    calls_df.write.parquet(f"{tmp_path}/calls")
    replay_args = f"--extractor replay --source {tmp_path}/calls --model-name m"
    enrich_command = (
        f"enrich '{folder}/my city.csv' {replay_args} --output {tmp_path}/e"
    )
    run(f"{enrich_command} --estimate-only --sample 10")
    assert "|10 " in capsys.readouterr().out and not (tmp_path / "e").exists()
    run(f"{enrich_command} --start-row 5 --max-rows 20 --max-cost 4")
    extend_args = f"--text-scores {tmp_path}/e/scores.csv --geo-centres {tmp_path}/centres.json --clusters 3"
    run(f"extend {folder}/processed.csv {extend_args} --output {tmp_path}/extended.csv")
    extended = _read_csv_output(tmp_path / "extended.csv")
    assert sorted(extended.id[extended.accuracy_risk == 1]) == [5, 6, 7]
    assert extended.geo_cluster.equals(extended.id % 3)
    run(
        f"train-for-serving '{folder}/my city.csv' --text-scores {tmp_path}/e/scores.csv --output {tmp_path}/serving"
    )
    assert (
        "accuracy_risk"
        in read_document(tmp_path / "serving/feature_template.json")["columns"]
    )


def test_keeps_most_important_correlated_feature():
    importance = {"a": 0.2, "b": 0.2, "c": 0.1, "d": 0.0}
    actions = [
        recommend_feature_action(
            name, [other for other in importance if other != name], importance
        )
        for name in importance
    ]
    assert actions == ["keep", "drop_correlated", "drop_correlated", "drop_noise"]
