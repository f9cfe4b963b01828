"""Read the metrics files written by training jobs into a single experiments table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staygauge.sources import storage
from staygauge.sources.tables import create_small_table

logger = logging.getLogger(__name__)

_EXPERIMENT_CONFIG_KEYS = ("target_transform", "feature_set")


def read_metrics_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return one row per file matching the paths or glob patterns, skipping unmatched paths.

    ``experiment_id`` is a hash of the file's ``path``, and ``report_json`` is its raw text, which may be invalid JSON.
    """
    matched_paths = [path for path in paths if storage.matches(spark, path)]
    if len(matched_paths) < len(paths):
        logger.warning(
            "No metrics file at %s",
            [path for path in paths if path not in matched_paths],
        )
    if matched_paths:
        df = spark.read.text(matched_paths, wholetext=True).selectExpr(
            "_metadata.file_path AS path", "value AS report_json"
        )
    else:
        df = create_small_table(spark, [], "path string, report_json string")
    config_exprs = (
        f"get_json_object(report_json, '$.metrics.{name}') AS {name}"
        for name in _EXPERIMENT_CONFIG_KEYS
    )
    return df.selectExpr(
        "xxhash64(path) AS experiment_id", "path", *config_exprs, "report_json"
    )
