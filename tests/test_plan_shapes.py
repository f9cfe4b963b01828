"""Test the physical plan properties that the jobs rely on to scale to very large tables."""

import re
from types import SimpleNamespace

import pytest

from staygauge.columns import RAW_ONLY_COLUMNS
from staygauge.operators import lookup
from staygauge.operators.cleaning import process_listings
from staygauge.plans import cleaning, enrichment, evaluation, exploration, features
from staygauge.plans.inputs import raw_listings
from staygauge.session import temporary_settings
from staygauge.sources import storage, workspace
from tests.support import executed_plan, collect_as_pandas


@pytest.fixture
def final_plan(spark):
    """Yield a function that returns a DataFrame's final executed plan without truncation."""
    no_truncation_conf = {
        "spark.sql.debug.maxToStringFields": 999,
        "spark.sql.maxMetadataStringLength": 9999,
    }
    with temporary_settings(spark, no_truncation_conf):
        yield lambda df: executed_plan(df).partition("== Initial Plan ==")[0]


def test_cleaning_scans_once_parses_once_and_shuffles_once(spark, odd_dir, final_plan):
    plan = final_plan(process_listings(raw_listings(spark, odd_dir)))
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (1, 1)
    assert len(re.findall(r"from_json\(ArrayType\(ArrayType", plan)) == len(
        ["amenities", "host_verifications"]
    )
    assert "PushedFilters: [IsNotNull(review_scores_rating)]" in plan
    assert "_url" not in plan and "Python" not in plan


def test_raw_text_is_not_shuffled_when_file_lookup_exceeds_broadcast_limit(
    spark, odd_dir, monkeypatch, capsys
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 0)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        process_listings(raw_listings(spark, odd_dir)).explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out
    )
    assert len(shuffle_inputs) == 3
    assert set(re.findall(r"(\w+)#", " ".join(shuffle_inputs))).isdisjoint(
        RAW_ONLY_COLUMNS
    )


@pytest.mark.parametrize(
    "query",
    [
        cleaning.amenity_features,
        cleaning.text_features,
        features.train_test_split,
        features.stratified_folds,
        features.target_encode_categories,
        evaluation.top_feature_importances,
        enrichment.render_prompts,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(
    spark, odd_dir, final_plan, query
):
    assert not re.search("Exchange|Python", final_plan(query(spark, odd_dir)))


@pytest.mark.parametrize(
    "query",
    [
        exploration.host_portfolio_stats,
        evaluation.roc_auc,
        enrichment.enrichment_backlog,
    ],
)
def test_windows_run_within_blocks_or_over_block_totals(
    spark, odd_dir, final_plan, query
):
    plan = final_plan(query(spark, odd_dir))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_block" in window for window in windows)
    assert not re.search("CartesianProduct|NestedLoopJoin", plan)


def test_null_join_keys_are_unmatched_and_spread_across_partitions(spark):
    df = spark.range(2000).selectExpr(
        "id", "if(id < 5, id, null) AS key", "map(id, id) AS tags"
    )
    lookup_df = spark.range(3).selectExpr("nullif(id, 0) AS key", "true AS found")
    with temporary_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined = collect_as_pandas(
            lookup.join_lookup_on_non_null_keys(df, lookup_df, ["key"]).selectExpr(
                "id", "found", "spark_partition_id() task"
            )
        )
    assert (len(joined), sorted(joined.dropna().id)) == (2000, [1, 2])
    assert joined.task.value_counts().max() < 700


def test_scan_prunes_unused_columns(spark, odd_dir, final_plan):
    plan = final_plan(exploration.city_rating_stats(spark, odd_dir))
    assert set(re.findall(r"ReadSchema: struct<(.*?)>", plan)) == {
        "city:string,review_scores_rating:double"
    }


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    long_lived_df = workspace.materialize(spark.range(3), "lasting")
    with workspace.short_lived_scratch(spark):
        short_lived_path = workspace.materialize(
            spark.range(3), "passing"
        ).inputFiles()[0]
    assert spark.conf.get("spark.checkpoint.dir", "staygauge") in short_lived_path
    assert not storage.exists(spark, short_lived_path)
    assert long_lived_df.count() == 3


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.scratch_path(cluster_session, "anything")
