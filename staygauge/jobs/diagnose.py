"""Feature diagnostics: detect collinear and uninformative features and recommend which to drop."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import desc

from staygauge.concurrency import run_concurrently
from staygauge.jobs.select_features import RANKING_FOREST
from staygauge.models.permutation import permutation_importance
from staygauge.models.problems import RatingRegression
from staygauge.operators import collinearity
from staygauge.operators.splitting import assign_splits, get_train_and_test
from staygauge.sources import storage
from staygauge.sources.sinks import write_table, write_tables
from staygauge.sources.tables import Table, read_labelled, create_table_from_records

logger = logging.getLogger(__name__)

_MAX_SUMMARY_ITEMS = 20
_SCHEMA = "feature string, high_pairs int, vif double, importance_mean double, importance_std double, advice string"


def recommend_feature_action(
    feature: str,
    correlated_features: Sequence[str],
    importance: dict[str, float | None],
) -> str:
    """Recommend dropping a feature if its importance is non-positive or a correlated feature is more important.

    Ties keep the feature whose name sorts first.
    """
    if importance[feature] is None:
        return "keep"
    if importance[feature] <= 0:
        return "drop_noise"
    top_feature = min(
        [feature, *correlated_features], key=lambda name: (-importance[name], name)
    )
    return "keep" if top_feature == feature else "drop_correlated"


def _sort_descending(rows: Sequence[Row], metric: str) -> list[Row]:
    return sorted(
        (row for row in rows if row[metric] is not None),
        key=lambda row: (-row[metric], row.feature),
    )


def _build_summary(
    numeric_cols: Sequence[str],
    pairs: Sequence[Row],
    vif_rows: Sequence[Row],
    importance_rows: Sequence[Row],
) -> dict:
    sorted_pairs = sorted(
        pairs,
        key=lambda pair: (
            numeric_cols.index(pair.feature_1),
            numeric_cols.index(pair.feature_2),
        ),
    )

    def filter_by_band(rows: Sequence[Row], band: str) -> list[dict]:
        return [row.asDict() for row in rows if row.band == band]

    high_pairs = filter_by_band(sorted_pairs, "high")
    severe_vifs = filter_by_band(vif_rows, "severe")
    removable_features = [row.feature for row in importance_rows if row.removable]
    return {
        "counts": {
            "high_pairs": len(high_pairs),
            "severe_features": len(severe_vifs),
            "useless_features": len(removable_features),
        },
        "high_correlation_pairs": high_pairs,
        "moderate_correlation_pairs": filter_by_band(sorted_pairs, "moderate")[
            :_MAX_SUMMARY_ITEMS
        ],
        "severe_inflation": severe_vifs,
        "concerning_inflation": filter_by_band(vif_rows, "concerning"),
        "top_features": [row.asDict() for row in importance_rows[:_MAX_SUMMARY_ITEMS]],
        "useless_features": removable_features,
    }


def _build_feature_diagnostics(
    importance_rows: Sequence[Row], pairs: Sequence[Row], vif_rows: Sequence[Row]
) -> list[dict]:
    vif = {row.feature: row.vif for row in vif_rows}
    importance = {row.feature: row.importance_mean for row in importance_rows}
    correlated_features = {feature: [] for feature in importance}
    for pair in pairs:
        if pair.band == "high":
            correlated_features[pair.feature_1].append(pair.feature_2)
            correlated_features[pair.feature_2].append(pair.feature_1)
    return [
        {
            **row.asDict(),
            "high_pairs": (
                len(correlated_features[row.feature]) if row.feature in vif else None
            ),
            "vif": vif.get(row.feature),
            "advice": recommend_feature_action(
                row.feature, correlated_features[row.feature], importance
            ),
        }
        for row in importance_rows
    ]


def _write_rankings(report_df: DataFrame, output_dir: str) -> None:
    def rank_by(metric: str, *extra_cols: str) -> DataFrame:
        non_null_df = report_df.select("feature", metric, *extra_cols).dropna(
            subset=metric
        )
        return non_null_df.coalesce(1).sortWithinPartitions(desc(metric), "feature")

    rankings = {
        "variance_inflation.csv": lambda: rank_by("vif"),
        "permutation_importance.csv": lambda: rank_by(
            "importance_mean", "importance_std"
        ),
    }
    write_tables(report_df.sparkSession, output_dir, rankings)


def diagnose_features(
    spark: SparkSession,
    processed: Table,
    output_dir: str,
    exclude: Sequence[str] = ("city",),
    seed: int = 42,
) -> DataFrame:
    """Return one row per feature with its high-correlation count, VIF, importance and recommended action.

    Permutation importance is computed for a random forest on the holdout set. Results collected to the driver
    have only one row per feature or feature pair.
    """
    labelled_df = read_labelled(spark, processed)
    problem = RatingRegression(exclude=exclude, target_encode=())
    numeric_cols = problem.feature_spec(labelled_df, RANKING_FOREST).numeric

    def compute_permutation_importance() -> list[Row]:
        train_df, test_df = get_train_and_test(assign_splits(labelled_df, seed=seed))
        return permutation_importance(
            problem.fit(train_df, RANKING_FOREST, seed), test_df, seed=seed
        ).collect()

    importance_rows, pairs, vif_rows, _ = run_concurrently(
        spark,
        compute_permutation_importance,
        lambda: collinearity.correlated_pairs(labelled_df, numeric_cols).collect(),
        lambda: collinearity.variance_inflation(labelled_df, numeric_cols).collect(),
        lambda: write_table(
            collinearity.correlation_matrix(labelled_df, numeric_cols),
            f"{output_dir}/correlation_matrix.csv",
        ),
    )
    report_df = create_table_from_records(
        spark, _build_feature_diagnostics(importance_rows, pairs, vif_rows), _SCHEMA
    )
    _write_rankings(report_df, output_dir)
    summary = _build_summary(
        numeric_cols,
        pairs,
        _sort_descending(vif_rows, "vif"),
        _sort_descending(importance_rows, "importance_mean"),
    )
    storage.write_json(spark, f"{output_dir}/summary.json", summary)
    logger.info("Feature diagnostics: %s", summary["counts"])
    return report_df
