"""Folders for intermediate tables and job outputs, inside the shared folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from staygauge.sources import storage

OUTPUT_SETTING = "spark.staygauge.outputDir"

_SCRATCH_FOLDER = f"scratch-{uuid.uuid4().hex}"
_temp_folder: ContextVar[str | None] = ContextVar("short_lived_folder", default=None)


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If none is set, fall back to a temporary folder in local mode only."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="staygauge-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def _unique_name(label: str) -> str:
    return f"{label}-{uuid.uuid4().hex[:12]}"


def output_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique, persistent output path for a named query, under ``spark.staygauge.outputDir`` if set."""
    root = (
        spark.conf.get(OUTPUT_SETTING, None)
        or f"{_get_checkpoint_folder(spark)}/staygauge/outputs"
    )
    return f"{root.rstrip('/')}/{_unique_name(job_name)}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on application exit."""
    folder = _temp_folder.get()
    if folder is None:
        folder = f"{_get_checkpoint_folder(spark)}/staygauge/{_SCRATCH_FOLDER}"
        storage.make_folder(spark, folder, remove_on_exit=True)
    return f"{folder}/{_unique_name(label)}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch paths created in this context on exit, so long-running streams don't accumulate them."""
    with storage.temporary_folder(spark, scratch_path(spark, "step")) as folder:
        token = _temp_folder.set(folder)
        try:
            yield
        finally:
            _temp_folder.reset(token)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to a scratch path as Parquet and read it back.

    This truncates the lineage, survives executor loss, and enables column pruning in later scans.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame, preserving its partitioning. Intended for narrow rows that need no column pruning."""
    _get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
